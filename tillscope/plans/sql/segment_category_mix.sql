-- Sales per main category inside and outside the high-value segment.
-- uses: purchase_lines, high_value_users
SELECT *, n_lines / sum(n_lines) OVER (PARTITION BY high_value) AS line_share
FROM (
    SELECT high_value, main_category, count(*) AS n_lines, count(DISTINCT id) AS buyers,
        coalesce(sum(price), 0) AS spend
    FROM (SELECT *, coalesce(id IN (SELECT id FROM high_value_users), false) AS high_value FROM purchase_lines)
    GROUP BY ALL
)
