-- The purchases none of whose lines has a category.
-- uses: parse_purchases, purchase_lines
SELECT DISTINCT purchase_id, id, coalesce(len(item_ids), 0)::INTEGER AS n_items,
    CASE WHEN item_ids IS NULL THEN 'unreadable' WHEN len(item_ids) = 0 THEN 'no_items' ELSE 'no_category' END AS reason
FROM parse_purchases
WHERE purchase_id NOT IN (SELECT purchase_id FROM purchase_lines WHERE category IS NOT NULL)
