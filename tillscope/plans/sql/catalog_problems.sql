-- The faults of each product's catalog entries.
-- uses: catalog_products, parse_purchases
WITH listed AS (
    SELECT product_id, count(*) AS n_entries, bool_or(price IS NULL) AS no_price, bool_or(leaf IS NULL) AS unmapped
    FROM catalog_products LEFT JOIN category_taxonomy ON leaf = category GROUP BY ALL
), bought AS (
    SELECT product_id, count(*) AS n_bought
    FROM (SELECT unnest(item_ids) AS product_id FROM parse_purchases) GROUP BY ALL
), findings AS (
    SELECT product_id,
        unnest([if(n_entries IS NULL, 'not_listed', NULL), if(n_entries > 1, 'listed_twice', NULL),
            if(no_price, 'no_price', NULL), if(unmapped, 'unmapped_category', NULL)]) AS problem,
        coalesce(n_entries, 0) AS n_entries, coalesce(n_bought, 0) AS n_bought
    FROM listed FULL JOIN bought USING (product_id)
)
SELECT * FROM findings WHERE product_id IS NOT NULL AND problem IS NOT NULL
