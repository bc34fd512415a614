-- The frequent sets of leaf categories within no other.
-- uses: leaf_category_baskets AS baskets, pruned_counts AS itemsets
WITH frequent AS (SELECT * FROM itemsets WHERE freq / total >= 0.02)
SELECT array_to_string(items, ',') AS itemset, len(items)::INTEGER AS n_items, freq
FROM frequent f
WHERE NOT EXISTS (FROM frequent larger WHERE len(larger.items) > len(f.items) AND list_has_all(larger.items, f.items))
