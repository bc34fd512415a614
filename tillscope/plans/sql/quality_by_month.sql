-- The quality report of each month of records.
-- uses: check_outcomes, parsed_dates
SELECT date_trunc('month', day)::DATE AS record_month, check_name, metric,
    count(*) FILTER (failed) AS n, count(*) AS n_rows, n / n_rows AS rate
FROM check_outcomes LEFT JOIN parsed_dates ON text = event_time
GROUP BY record_month, check_name, metric
