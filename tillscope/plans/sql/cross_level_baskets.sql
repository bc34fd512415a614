-- The main and leaf categories of each user and of each purchase.
-- uses: purchase_lines
WITH items AS (
    SELECT id, purchase_id, unnest(['main=' || main_category, 'leaf=' || category]) AS item FROM purchase_lines
)
SELECT 'id' AS part, list(DISTINCT item) AS items FROM items WHERE item IS NOT NULL GROUP BY id
UNION ALL SELECT 'purchase_id', list(DISTINCT item) FROM items WHERE item IS NOT NULL GROUP BY purchase_id
