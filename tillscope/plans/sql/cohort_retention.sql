-- The users of each cohort who buy in each month from their sign-up on.
-- uses: current_users, parse_purchases
WITH cohorts AS (
    SELECT id, date_trunc('month', registered)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM current_users WHERE registered IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, purchase_date)::INTEGER AS months_since, cohort_size,
    count(DISTINCT id) AS buyers, buyers / cohort_size AS retention
FROM cohorts JOIN parse_purchases USING (id)
WHERE purchase_date >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
