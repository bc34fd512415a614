-- Rules across main and leaf categories that involve electronics.
-- uses: cross_level_baskets AS baskets, cross_level_counts AS itemsets, all_rules
SELECT all_rules.part AS basket_key, antecedent, consequent, support, confidence, lift
FROM all_rules JOIN itemsets
    ON itemsets.part = all_rules.part AND items = list_sort(list_append(antecedent_items, consequent))
WHERE confidence >= 0.5 AND list_contains(implied, 'main=电子产品')
