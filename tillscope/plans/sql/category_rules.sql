-- Rules among stated categories that involve electronics.
-- uses: stated_category_baskets AS baskets, pruned_counts AS itemsets, all_rules
SELECT antecedent, consequent, support, confidence, lift FROM all_rules
WHERE support >= 0.02 AND confidence >= 0.5 AND (consequent = '电子产品' OR list_contains(antecedent_items, '电子产品'))
