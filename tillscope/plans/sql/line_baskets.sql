-- The payment method and main category of each line.
-- uses: purchase_lines
SELECT 0 AS part, ['pay=' || payment_method, 'cat=' || main_category] AS items
FROM purchase_lines WHERE payment_method IS NOT NULL
