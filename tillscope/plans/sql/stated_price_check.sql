-- The checkable purchases whose stated price is over 1% off the catalog's.
-- uses: parse_purchases, catalog_products
WITH prices AS (SELECT product_id, min(price) AS price FROM catalog_products GROUP BY ALL HAVING count(*) = 1)
SELECT purchase_id, count(*)::INTEGER AS n_items, average_price, avg(price) AS catalog_average
FROM (SELECT purchase_id, average_price, unnest(item_ids) AS product_id FROM (SELECT DISTINCT * FROM parse_purchases))
LEFT JOIN prices USING (product_id)
GROUP BY purchase_id, average_price
HAVING count(price) = count(*) AND abs(average_price - catalog_average) > 0.01 * abs(catalog_average)
