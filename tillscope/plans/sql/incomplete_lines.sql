-- The lines that lack a payment method, category or price.
-- uses: purchase_lines
SELECT * FROM purchase_lines WHERE payment_method IS NULL OR category IS NULL OR price IS NULL
