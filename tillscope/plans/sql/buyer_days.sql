-- The main categories of each user, numbered as a buyer, on each day.
-- uses: purchase_lines
SELECT dense_rank() OVER (ORDER BY id) AS buyer, purchase_date AS day, list_sort(list(DISTINCT main_category)) AS items
FROM purchase_lines WHERE purchase_date IS NOT NULL GROUP BY id, purchase_date
