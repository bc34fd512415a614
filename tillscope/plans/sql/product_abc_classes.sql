-- Products by falling spend, classed by the share of all spend that comes before them.
-- uses: purchase_lines
WITH ranked AS (
    SELECT item_id AS product_id, sum(round(price * 100)::BIGINT)::BIGINT AS spend_cents,
        sum(spend_cents) OVER (ORDER BY spend_cents DESC, item_id) AS running, sum(spend_cents) OVER () AS total
    FROM purchase_lines GROUP BY item_id HAVING spend_cents > 0
)
SELECT product_id, spend_cents, running / total AS running_share,
    CASE WHEN 100 * (running - spend_cents) < 80 * total THEN 'A'
        WHEN 100 * (running - spend_cents) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
