-- The three main categories with the most lines in each province.
-- uses: purchase_lines, current_users
SELECT province, row_number() OVER (PARTITION BY province ORDER BY n_lines DESC, main_category)::INTEGER AS place,
    main_category, n_lines, n_lines / sum(n_lines) OVER (PARTITION BY province) AS share
FROM (
    SELECT province, main_category, count(*) AS n_lines FROM purchase_lines JOIN current_users USING (id) GROUP BY ALL
)
QUALIFY place <= 3
