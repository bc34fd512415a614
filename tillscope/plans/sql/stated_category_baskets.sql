-- The categories stated on each user's purchases with items.
-- uses: parse_purchases
SELECT 0 AS part, list(DISTINCT stated_category) AS items
FROM parse_purchases WHERE len(item_ids) > 0 AND stated_category IS NOT NULL GROUP BY id
