-- Sales by the credit score of the version of the buyer's details that held on the day.
-- uses: purchase_lines, user_history
SELECT (floor(credit_score / 50) * 50)::BIGINT AS credit_band, count(*) AS n_lines, count(DISTINCT l.id) AS buyers,
    coalesce(sum(price), 0) AS spend
FROM purchase_lines l
LEFT JOIN user_history h ON h.id = l.id
    AND purchase_date >= valid_from AND purchase_date < coalesce(valid_to, 'infinity')
WHERE l.id IS NOT NULL AND purchase_date IS NOT NULL
GROUP BY ALL
