-- Rules that end in a refund.
-- uses: purchase_trait_baskets AS baskets, subset_counts AS itemsets, all_rules
SELECT antecedent, consequent, support, confidence, lift FROM all_rules
WHERE support >= 0.005 AND confidence >= 0.4 AND consequent = 'refund'
