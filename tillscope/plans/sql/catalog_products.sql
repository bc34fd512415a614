-- One row per element of each catalog document's list of products.
WITH elements AS (
    SELECT unnest(json_extract(doc, '$.products[*]')) AS product
    FROM (SELECT CASE WHEN json_valid(body) THEN body END AS doc FROM catalog_documents)
)
SELECT
    CASE WHEN json_type(product, '$.id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(product ->> '$.id' AS BIGINT) END AS product_id,
    product ->> '$.category' AS category,
    CASE WHEN json_type(product, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (product ->> '$.price')::DOUBLE END AS price
FROM elements
