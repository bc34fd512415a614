-- The leaf categories of each purchase.
-- uses: purchase_lines
SELECT 0 AS part, list(DISTINCT category) AS items FROM purchase_lines WHERE category IS NOT NULL GROUP BY purchase_id
