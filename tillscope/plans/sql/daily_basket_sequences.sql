-- The frequent patterns whose steps are sets within one day, found by following each user's earliest match.
-- uses: buyer_days
WITH RECURSIVE sets AS (
    SELECT buyer, day, bit_count(mask)::INTEGER AS size,
        array_to_string(list_filter(items, lambda item, i: (mask >> (i - 1)) & 1 = 1), '+') AS step
    FROM (SELECT *, unnest(range(1, 1 << len(items))) AS mask FROM buyer_days)
    WHERE size <= 5
), steps AS (
    SELECT *, lag(day, 1, '-infinity'::DATE) OVER (PARTITION BY buyer, step ORDER BY day) AS same_step_before FROM sets
), matches AS (
    SELECT buyer, []::VARCHAR[] AS chosen, 0 AS n_items, '-infinity'::DATE AS reached, count(*) OVER () AS total
    FROM buyer_days GROUP BY buyer
    UNION ALL
    SELECT m.buyer, list_append(chosen, step), n_items + size, day, total
    FROM matches m JOIN steps s ON s.buyer = m.buyer AND reached >= same_step_before AND reached < day
    WHERE n_items < 5 AND n_items + size <= 5
    QUALIFY count(*) OVER (PARTITION BY chosen, step) / total >= 0.005
)
SELECT array_to_string(chosen, ',') AS pattern, len(chosen)::INTEGER AS n_steps, n_items, count(*) AS freq
FROM matches WHERE n_items > 0 GROUP BY ALL
