-- The main categories of each user in each calendar quarter.
-- uses: purchase_lines
SELECT quarter(purchase_date)::INTEGER AS part, list(DISTINCT main_category) AS items
FROM purchase_lines WHERE purchase_date IS NOT NULL GROUP BY part, id
