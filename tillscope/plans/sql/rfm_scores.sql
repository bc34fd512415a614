-- Each buyer's three measures, scored by the number of buyers who are strictly worse.
-- uses: purchase_lines
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT id, (DATE '2025-01-01' - max(purchase_date))::INTEGER AS recency_days,
        count(DISTINCT purchase_id) AS purchases, coalesce(sum(round(price * 100)::BIGINT), 0)::BIGINT AS spend_cents
    FROM purchase_lines WHERE id IS NOT NULL AND purchase_date <= DATE '2025-01-01' GROUP BY id
)
