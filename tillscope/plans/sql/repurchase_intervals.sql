-- The gaps between a buyer's consecutive days of buying from each main category.
-- uses: purchase_lines
SELECT main_category, count(*) AS n_gaps, count(DISTINCT id) AS repeat_buyers, avg(gap) AS mean_days,
    quantile_disc(gap, 0.5)::INTEGER AS median_days, quantile_disc(gap, 0.9)::INTEGER AS p90_days
FROM (
    SELECT *, purchase_date - lag(purchase_date) OVER (PARTITION BY id, main_category ORDER BY purchase_date) AS gap
    FROM (SELECT DISTINCT id, main_category, purchase_date FROM purchase_lines WHERE id IS NOT NULL)
)
WHERE gap IS NOT NULL GROUP BY ALL
