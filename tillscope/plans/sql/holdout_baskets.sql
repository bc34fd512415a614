-- The main categories of each user before 2024, and from then on.
-- uses: purchase_lines
SELECT if(purchase_date < DATE '2024-01-01', 'earlier', 'later') AS part, list(DISTINCT main_category) AS items
FROM purchase_lines WHERE purchase_date IS NOT NULL GROUP BY part, id
