-- Sales and refunds per day and main category.
-- uses: purchase_lines
SELECT purchase_date, main_category, count(*) AS n_lines, coalesce(sum(price), 0) AS spend,
    count(*) FILTER (purchase_status IN ('已退款', '部分退款')) AS refunded_lines
FROM purchase_lines GROUP BY ALL
