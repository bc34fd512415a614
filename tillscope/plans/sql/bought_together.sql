-- The five commonest partners of each product.
-- uses: product_pairs, basket_products
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY together DESC, partner_id)::INTEGER AS place,
    partner_id, together, together / n_product AS confidence,
    together / n_product * (SELECT count(DISTINCT purchase_id) FROM basket_products) / n_partner AS lift
FROM product_pairs
QUALIFY place <= 5
