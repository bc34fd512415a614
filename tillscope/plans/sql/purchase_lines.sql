-- The fact table of bought items.
-- uses: typed_purchases, catalog_products
SELECT purchase_id, id, item_pos, item_id, category, price, coalesce(main_category, '其他') AS main_category,
    purchase_date, payment_method, purchase_status
FROM (
    SELECT * EXCLUDE (item_ids), unnest(item_ids) AS item_id,
        (generate_subscripts(item_ids, 1) - 1)::INTEGER AS item_pos
    FROM typed_purchases
)
LEFT JOIN catalog_products ON product_id = item_id
LEFT JOIN category_taxonomy ON leaf = category
