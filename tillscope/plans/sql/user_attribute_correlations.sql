-- Pearson correlations of every two attributes, in both populations.
-- uses: clean_users, segment_members
WITH people AS (
    SELECT population, [age, avg_purchase, credit_score, income, purchase_freq, reg_days] AS x
    FROM (SELECT 'all' AS population, * FROM clean_users
        UNION ALL BY NAME SELECT 'high_value' AS population, * FROM segment_members)
), names AS (
    SELECT unnest(['age', 'avg_purchase', 'credit_score', 'income', 'purchase_freq', 'reg_days']) AS name,
        unnest(range(1, 7)) AS i
), pairs AS (
    SELECT unnest(['all', 'high_value']) AS population, a.name AS column_a, b.name AS column_b, a.i AS i, b.i AS j
    FROM names a JOIN names b ON a.i < b.i
)
SELECT pairs.population, column_a, column_b, count(x) AS n,
    CASE WHEN min(x[i]) < max(x[i]) AND min(x[j]) < max(x[j]) THEN corr(x[i], x[j]) END AS correlation
FROM pairs LEFT JOIN people ON people.population = pairs.population AND isfinite(x[i]) AND isfinite(x[j])
GROUP BY ALL
