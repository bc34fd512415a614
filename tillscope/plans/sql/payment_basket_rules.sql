-- Rules among main categories over one basket per payment method.
-- uses: payment_method_baskets AS baskets, subset_counts AS itemsets, all_rules
SELECT antecedent, consequent, support, confidence, lift FROM all_rules WHERE support >= 0.01 AND confidence >= 0.6
