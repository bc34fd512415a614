-- Count, variety and range of two labels, over the lines with a payment method.
-- uses: purchase_lines
SELECT 'payment_method' AS column_name, count(*) AS n, count(DISTINCT payment_method) AS n_distinct,
    min(payment_method) AS min_value, max(payment_method) AS max_value
FROM purchase_lines WHERE payment_method IS NOT NULL
UNION ALL
SELECT 'main_category', count(*), count(DISTINCT main_category), min(main_category), max(main_category)
FROM purchase_lines WHERE payment_method IS NOT NULL
