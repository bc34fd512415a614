-- The main categories, payment method and refund of each purchase.
-- uses: purchase_lines
SELECT 0 AS part, list_distinct(flatten(list([
    'cat=' || main_category, 'pay=' || payment_method, if(purchase_status IN ('已退款', '部分退款'), 'refund', NULL)
]))) AS items
FROM purchase_lines GROUP BY purchase_id
