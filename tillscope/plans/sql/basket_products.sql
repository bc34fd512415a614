-- The distinct products of each purchase.
-- uses: parse_purchases
SELECT DISTINCT * FROM (SELECT purchase_id, unnest(item_ids) AS product_id FROM parse_purchases)
WHERE product_id IS NOT NULL
