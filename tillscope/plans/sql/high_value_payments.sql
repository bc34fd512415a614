-- Expensive lines by payment method.
-- uses: purchase_lines
SELECT payment_method, count(*) AS n FROM purchase_lines WHERE price > 5000 AND payment_method IS NOT NULL GROUP BY ALL
