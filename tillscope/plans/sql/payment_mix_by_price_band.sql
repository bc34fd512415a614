-- The share of each payment method in each band of price.
-- uses: purchase_lines
SELECT *, n / sum(n) OVER (PARTITION BY price_band) AS share
FROM (
    SELECT least(6, greatest(1, ceil(price / 1000)))::INTEGER AS price_band, payment_method, count(*) AS n
    FROM purchase_lines WHERE price IS NOT NULL AND payment_method IS NOT NULL GROUP BY ALL
)
