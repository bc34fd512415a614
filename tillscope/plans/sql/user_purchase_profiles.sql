-- The totals and favourites of each buyer.
-- uses: purchase_lines
WITH totals AS (
    SELECT id, count(DISTINCT purchase_id) AS purchases, count(*) AS n_lines, coalesce(sum(price), 0) AS spend,
        count(*) FILTER (purchase_status IN ('已退款', '部分退款')) AS refunded_lines,
        min(purchase_date) AS first_date, max(purchase_date) AS last_date
    FROM purchase_lines WHERE id IS NOT NULL GROUP BY id
), categories AS (
    SELECT id, main_category AS top_category FROM purchase_lines GROUP BY id, main_category
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, main_category) = 1
), payments AS (
    SELECT id, payment_method AS top_payment FROM purchase_lines WHERE payment_method IS NOT NULL
    GROUP BY id, payment_method
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, payment_method) = 1
)
SELECT * FROM totals JOIN categories USING (id) LEFT JOIN payments USING (id)
