-- The main categories of each user.
-- uses: purchase_lines
SELECT 0 AS part, id, list(DISTINCT main_category) AS items FROM purchase_lines GROUP BY id
