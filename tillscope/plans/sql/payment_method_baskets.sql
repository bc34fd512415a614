-- The main categories paid for by each method.
-- uses: purchase_lines
SELECT 0 AS part, list(DISTINCT main_category) AS items
FROM purchase_lines WHERE payment_method IS NOT NULL GROUP BY payment_method
