-- The parsed columns of every purchase record.
-- uses: typed_purchases
SELECT purchase_id, id, purchase_date, average_price, stated_category, item_ids FROM typed_purchases
