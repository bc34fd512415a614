-- The distinct leaf categories of each user.
-- uses: purchase_lines
SELECT id, list_sort(list(DISTINCT category)) AS categories, count(DISTINCT category)::INTEGER AS n_categories
FROM purchase_lines WHERE category IS NOT NULL GROUP BY id
