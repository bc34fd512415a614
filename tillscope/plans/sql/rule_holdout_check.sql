-- The rules of the earlier baskets, measured again on the later ones.
-- uses: holdout_baskets AS baskets, subset_counts AS itemsets, all_rules
SELECT antecedent, consequent, support, confidence,
    count(*) FILTER (list_contains(items, consequent))
        / nullif((SELECT count(*) FROM baskets WHERE part = 'later'), 0) AS later_support,
    count(*) FILTER (list_contains(items, consequent)) / nullif(count(items), 0) AS later_confidence
FROM all_rules r LEFT JOIN (FROM baskets WHERE part = 'later') ON list_has_all(items, antecedent_items)
WHERE r.part = 'earlier' AND support >= 0.02 AND confidence >= 0.5
GROUP BY antecedent, consequent, support, confidence
