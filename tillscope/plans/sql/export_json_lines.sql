-- The parsed purchases with their item lists as text.
-- uses: parse_purchases
SELECT * REPLACE (coalesce(array_to_string(item_ids, ','), '') AS item_ids) FROM parse_purchases
