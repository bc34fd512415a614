-- Summary statistics of the finite values of each numeric attribute.
-- uses: clean_users
WITH stacked AS (
    SELECT unnest(['age', 'income', 'credit_score', 'avg_purchase', 'purchase_freq', 'reg_days']) AS column_name,
        unnest([age, income, credit_score, avg_purchase, purchase_freq, reg_days]) AS raw
    FROM clean_users
)
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value, max(x) AS max_value
FROM (SELECT column_name, CASE WHEN isfinite(raw) THEN raw END AS x FROM stacked)
GROUP BY ALL
