-- The sets of main categories that 2% of users hold.
-- uses: main_category_baskets AS baskets, subset_counts AS itemsets
SELECT array_to_string(items, ',') AS itemset, len(items)::INTEGER AS n_items, freq, freq / total AS support
FROM itemsets WHERE support >= 0.02
