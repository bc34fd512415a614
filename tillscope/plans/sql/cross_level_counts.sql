-- The sets that 2% of baskets(part, items) hold and in which no main category follows a leaf of its own.
WITH RECURSIVE matches AS (
    SELECT part, list_sort(items) AS rest, []::VARCHAR[] AS chosen, []::VARCHAR[] AS implied,
        count(*) OVER (PARTITION BY part) AS total
    FROM baskets
    UNION ALL
    SELECT part, rest[i + 1:], list_append(chosen, rest[i]),
        list_append(implied, if(rest[i] LIKE 'leaf=%', 'main=' || coalesce(main_category, '其他'), rest[i])), total
    FROM (SELECT *, unnest(range(1, len(rest) + 1)) AS i FROM matches)
    LEFT JOIN category_taxonomy ON rest[i] = 'leaf=' || leaf
    WHERE NOT list_contains(implied, rest[i])
    QUALIFY count(*) OVER (PARTITION BY part, chosen, rest[i]) / total >= 0.02
)
SELECT part, chosen AS items, implied, count(*) AS freq, total FROM matches WHERE len(chosen) > 0 GROUP BY ALL
