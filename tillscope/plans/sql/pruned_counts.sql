-- Like subset_counts for large baskets, following only sets that 0.5% of baskets(part, items) hold.
WITH RECURSIVE matches AS (
    SELECT part, list_sort(items) AS rest, []::VARCHAR[] AS chosen, count(*) OVER (PARTITION BY part) AS total
    FROM baskets
    UNION ALL
    SELECT part, rest[i + 1:], list_append(chosen, rest[i]), total
    FROM (SELECT *, unnest(range(1, len(rest) + 1)) AS i FROM matches)
    QUALIFY count(*) OVER (PARTITION BY part, chosen, rest[i]) / total >= 0.005
)
SELECT part, chosen AS items, count(*) AS freq, total FROM matches WHERE len(chosen) > 0 GROUP BY ALL
