-- PageRank after ten iterations over the listed pairs of products.
-- uses: product_pairs
WITH RECURSIVE products AS (
    SELECT product_id, count(*) AS partners, sum(together) AS strength, count(*) OVER () AS n
    FROM product_pairs GROUP BY product_id
), scores AS (
    SELECT 0 AS iteration, product_id, 1 / n AS score FROM products
    UNION ALL
    SELECT iteration + 1, partner_id, 0.15 / n + 0.85 * sum(score * together / strength)
    FROM scores JOIN products USING (product_id) JOIN product_pairs USING (product_id)
    WHERE iteration < 10
    GROUP BY iteration, partner_id, n
)
SELECT product_id, partners, score FROM scores JOIN products USING (product_id) WHERE iteration = 10
