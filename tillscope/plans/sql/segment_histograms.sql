-- The members in each bin of each attribute.
-- uses: high_value_users, segment_bins
WITH stacked AS (
    SELECT unnest(['income', 'credit_score', 'reg_days']) AS attribute, unnest([income, credit_score, reg_days]) AS x
    FROM high_value_users
)
SELECT column_name, bin, lo, hi, count(x) AS n
FROM segment_bins LEFT JOIN stacked ON attribute = column_name AND x >= lo AND (x < hi OR bin = 15)
GROUP BY ALL
