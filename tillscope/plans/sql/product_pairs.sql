-- Every two products that share a purchase, in both orders, with the purchases of both and of each.
-- uses: basket_products
WITH members AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM basket_products)
SELECT a.product_id, b.product_id AS partner_id, count(*) AS together, a.n AS n_product, b.n AS n_partner
FROM members a JOIN members b ON a.purchase_id = b.purchase_id AND a.product_id <> b.product_id
GROUP BY ALL
