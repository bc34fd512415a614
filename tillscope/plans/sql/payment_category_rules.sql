-- Rules between payment methods and main categories.
-- uses: line_baskets AS baskets, subset_counts AS itemsets, all_rules
SELECT antecedent, consequent, support, confidence, lift FROM all_rules WHERE support >= 0.01 AND confidence >= 0.6
