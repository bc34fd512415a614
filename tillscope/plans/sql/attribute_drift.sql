-- One less the overlap between each month's shares of the overall deciles and the overall shares.
-- uses: clean_users, parsed_dates
WITH stacked AS (
    SELECT * FROM (
        SELECT date_trunc('month', day)::DATE AS record_month, unnest(['age', 'income', 'credit_score']) AS column_name,
            unnest([age, income, credit_score]) AS x
        FROM clean_users JOIN parsed_dates ON text = event_time
    ) WHERE isfinite(x) AND record_month IS NOT NULL
), deciles AS (
    SELECT column_name, quantile_disc(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cuts
    FROM stacked GROUP BY ALL
), shares AS (
    SELECT *, k / sum(k) OVER (PARTITION BY column_name, record_month) AS own,
        sum(k) OVER (PARTITION BY column_name, bin) / sum(k) OVER (PARTITION BY column_name) AS overall
    FROM (
        SELECT record_month, column_name, len(list_filter(cuts, lambda cut: x > cut)) AS bin, count(*) AS k
        FROM stacked JOIN deciles USING (column_name) GROUP BY ALL
    )
)
SELECT record_month, column_name, sum(k)::BIGINT AS n, 1 - sum(least(own, overall)) AS drift FROM shares GROUP BY ALL
