-- The main categories that each user had refunded.
-- uses: purchase_lines
SELECT 0 AS part, list(DISTINCT main_category) AS items
FROM purchase_lines WHERE purchase_status IN ('已退款', '部分退款') GROUP BY id
