-- Monthly totals of the lines of each purchase, taken once.
-- uses: typed_purchases, catalog_products
SELECT date_trunc('month', purchase_date)::DATE AS purchase_month, coalesce(t.main_category, '其他') AS main_category,
    count(*) AS n_lines, count(DISTINCT purchase_id) AS purchases, coalesce(sum(price), 0) AS spend
FROM (SELECT purchase_id, purchase_date, unnest(item_ids) AS item_id FROM (SELECT DISTINCT * FROM typed_purchases))
LEFT JOIN catalog_products ON product_id = item_id
LEFT JOIN category_taxonomy t ON leaf = category
GROUP BY ALL
