-- The frequent sets of the payment baskets that lie within no set that is as frequent.
-- uses: payment_method_baskets AS baskets, subset_counts AS itemsets
SELECT array_to_string(items, ',') AS itemset, len(items)::INTEGER AS n_items, freq
FROM itemsets s
WHERE freq / total >= 0.01 AND NOT EXISTS (
    FROM itemsets larger WHERE larger.freq = s.freq AND larger.items <> s.items AND list_has_all(larger.items, s.items)
)
