-- Monthly sales against those one month and one year earlier.
-- uses: purchase_lines
WITH months AS (
    SELECT date_trunc('month', purchase_date)::DATE AS purchase_month, main_category, count(*) AS n_lines,
        coalesce(sum(price), 0) AS spend
    FROM purchase_lines WHERE purchase_date IS NOT NULL GROUP BY ALL
)
SELECT now.*, now.n_lines / m.n_lines AS month_ratio, now.n_lines / y.n_lines AS year_ratio
FROM months now
LEFT JOIN months m ON m.main_category = now.main_category AND m.purchase_month = now.purchase_month - INTERVAL 1 MONTH
LEFT JOIN months y ON y.main_category = now.main_category AND y.purchase_month = now.purchase_month - INTERVAL 1 YEAR
