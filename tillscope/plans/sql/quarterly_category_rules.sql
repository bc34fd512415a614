-- Rules among main categories within each calendar quarter.
-- uses: quarterly_baskets AS baskets, subset_counts AS itemsets, all_rules
SELECT part AS quarter, antecedent, consequent, support, confidence, lift FROM all_rules
WHERE support >= 0.02 AND confidence >= 0.5
