-- The ten products with the most lines in each main category.
-- uses: purchase_lines
SELECT main_category, row_number() OVER (PARTITION BY main_category ORDER BY count(*) DESC, item_id)::INTEGER AS place,
    item_id, count(*) AS n_lines, count(DISTINCT id) AS buyers, coalesce(sum(price), 0) AS spend
FROM purchase_lines WHERE item_id IS NOT NULL GROUP BY main_category, item_id
QUALIFY place <= 10
