-- Refund counts and rates at four levels.
-- uses: purchase_lines
SELECT ['both', 'category', 'payment', 'total'][grouping(main_category, payment_method) + 1] AS level,
    main_category, payment_method, count(*) AS n_lines,
    count(*) FILTER (purchase_status = '已退款') AS full_refunds,
    count(*) FILTER (purchase_status = '部分退款') AS partial_refunds,
    (full_refunds + partial_refunds) / n_lines AS refund_rate
FROM purchase_lines GROUP BY CUBE (main_category, payment_method) HAVING n_lines > 0
