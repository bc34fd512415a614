-- Users, median income and mean credit score by province and age band.
-- uses: current_users
SELECT province, age // 10 * 10 AS age_band, count(*) AS n_users,
    quantile_disc(income, 0.5) FILTER (isfinite(income)) AS median_income, avg(credit_score) AS mean_credit
FROM current_users GROUP BY ALL
