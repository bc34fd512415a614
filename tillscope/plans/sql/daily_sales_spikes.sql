-- The days with over twice the mean sales of the 28 days before.
-- uses: daily_category_sales
SELECT now.main_category, now.purchase_date, now.n_lines, avg(earlier.n_lines) AS baseline
FROM daily_category_sales now
JOIN daily_category_sales earlier ON earlier.main_category = now.main_category
    AND now.purchase_date - earlier.purchase_date BETWEEN 1 AND 28
GROUP BY ALL
HAVING now.n_lines > 2 * baseline
