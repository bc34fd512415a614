-- The frequent patterns whose last step follows the others for half of their users.
-- uses: line_patterns
SELECT array_to_string(x.items, ',') AS antecedent, y.items[1] AS consequent, whole.freq,
    whole.freq / x.freq AS confidence, confidence / (y.freq / y.total) AS lift
FROM line_patterns whole
JOIN line_patterns x ON x.items = array_pop_back(whole.items)
JOIN line_patterns y ON y.items = [whole.items[-1]]
WHERE confidence >= 0.5
