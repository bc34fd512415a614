-- Every rule with one consequent that itemsets(part, items, freq, total) give, without thresholds.
SELECT whole.part, x.items AS antecedent_items, array_to_string(x.items, ',') AS antecedent, consequent,
    whole.freq / whole.total AS support, whole.freq / x.freq AS confidence, confidence / (y.freq / y.total) AS lift
FROM (SELECT *, unnest(items) AS consequent FROM itemsets) whole
JOIN itemsets x ON x.part = whole.part AND x.items = list_filter(whole.items, lambda item: item <> consequent)
JOIN itemsets y ON y.part = whole.part AND y.items = [consequent]
