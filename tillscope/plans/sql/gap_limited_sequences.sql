-- The frequent patterns with steps 1 to 30 days apart, found by following every match.
-- uses: buyer_days
WITH RECURSIVE events AS (
    SELECT buyer, day, unnest(items) AS item FROM buyer_days
), matches AS (
    SELECT buyer, item AS pattern, 1 AS n_steps, day, max(buyer) OVER () AS total FROM events
    UNION ALL
    SELECT * FROM (
        SELECT DISTINCT buyer, pattern || ',' || item AS pattern, n_steps + 1, events.day, total
        FROM (
            SELECT DISTINCT buyer, pattern, n_steps, later.day, total
            FROM matches JOIN buyer_days later USING (buyer)
            WHERE n_steps < 5 AND later.day - matches.day BETWEEN 1 AND 30
        ) JOIN events USING (buyer, day)
    )
    QUALIFY count(DISTINCT buyer) OVER (PARTITION BY pattern) / total >= 0.005
)
SELECT pattern, n_steps, count(DISTINCT buyer) AS freq FROM matches WHERE n_steps > 1 GROUP BY ALL
