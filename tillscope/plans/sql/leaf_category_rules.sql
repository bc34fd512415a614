-- Rules among the leaf categories of single purchases.
-- uses: purchase_leaf_baskets AS baskets, pruned_counts AS itemsets, all_rules
SELECT antecedent, consequent, support, confidence, lift FROM all_rules WHERE support >= 0.005 AND confidence >= 0.4
