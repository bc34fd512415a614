-- The consequents of the rules that apply to each user.
-- uses: main_category_baskets AS baskets, subset_counts AS itemsets, all_rules
SELECT id, consequent AS suggested, count(*) AS n_rules, max(confidence) AS confidence
FROM baskets JOIN all_rules ON list_has_all(items, antecedent_items) AND NOT list_contains(items, consequent)
WHERE id IS NOT NULL AND support >= 0.02 AND confidence >= 0.5
GROUP BY ALL
