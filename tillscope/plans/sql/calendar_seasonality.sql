-- Lines by month and by weekday, counted from Sunday, with their share of the main category.
-- uses: purchase_lines
SELECT *, n / sum(n) OVER (PARTITION BY grain, main_category) AS share
FROM (
    SELECT 'month' AS grain, month(purchase_date)::INTEGER AS period, main_category, count(*) AS n
    FROM purchase_lines GROUP BY ALL
    UNION ALL
    SELECT 'weekday', dayofweek(purchase_date)::INTEGER + 1, main_category, count(*) FROM purchase_lines GROUP BY ALL
)
