-- For every set within any row of baskets(part, items): the baskets of that part holding it, and their total.
WITH RECURSIVE subsets AS (
    SELECT part, list_sort(items) AS basket, count(*) AS weight, []::VARCHAR[] AS chosen, 0::BIGINT AS last
    FROM baskets GROUP BY part, basket
    UNION ALL
    SELECT part, basket, weight, list_append(chosen, basket[i]), i
    FROM (SELECT *, unnest(range(last + 1, len(basket) + 1)) AS i FROM subsets)
)
SELECT part, chosen AS items, sum(weight)::BIGINT AS freq, max(freq) OVER (PARTITION BY part) AS total
FROM subsets GROUP BY part, chosen
QUALIFY len(chosen) > 0
