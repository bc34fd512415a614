-- Fifteen bins of equal width over each attribute's range in the segment.
-- uses: high_value_users
WITH stacked AS (
    SELECT unnest(['income', 'credit_score', 'reg_days']) AS column_name, unnest([income, credit_score, reg_days]) AS x
    FROM high_value_users
), ranges AS (
    SELECT column_name, CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS pad, min(x) - pad AS low, max(x) + pad AS high
    FROM stacked GROUP BY column_name
)
SELECT column_name, bin::INTEGER AS bin, low + (high - low) * (bin - 1) / 15 AS lo, low + (high - low) * bin / 15 AS hi
FROM (SELECT *, unnest(range(1, 16)) AS bin FROM ranges)
