-- The least product that each linked product can reach, and how many share it.
-- uses: product_pairs
WITH RECURSIVE links AS (
    SELECT product_id, partner_id FROM product_pairs
    WHERE together >= 3 AND 20 * together >= greatest(n_product, n_partner)
), reached AS (
    SELECT product_id, product_id AS origin FROM links
    UNION
    SELECT partner_id, origin FROM reached JOIN links USING (product_id) WHERE origin < partner_id
)
SELECT *, count(*) OVER (PARTITION BY bundle_id) AS bundle_size
FROM (SELECT product_id, min(origin) AS bundle_id FROM reached GROUP BY ALL)
