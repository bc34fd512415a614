-- Each month's raw, distinct, gross and net spend.
-- uses: purchase_lines
WITH lines AS (
    SELECT *, row_number() OVER (
        PARTITION BY purchase_id, item_pos ORDER BY price NULLS LAST, category NULLS LAST) = 1 AS in_ledger
    FROM purchase_lines
    JOIN (SELECT purchase_id, count(*) AS copies FROM purchase_records GROUP BY purchase_id) USING (purchase_id)
)
SELECT date_trunc('month', purchase_date)::DATE AS purchase_month, count(*) AS raw_lines,
    coalesce(sum(price), 0) AS raw_spend, coalesce(sum(price / copies), 0) AS distinct_spend,
    count(*) FILTER (in_ledger) AS ledger_lines, count(*) FILTER (in_ledger AND price IS NULL) AS unpriced_lines,
    coalesce(sum(price) FILTER (in_ledger), 0) AS gross_spend,
    coalesce(sum(price) FILTER (in_ledger AND purchase_status = '已退款'), 0) AS refunded_spend,
    coalesce(sum(price) FILTER (in_ledger AND purchase_status IS DISTINCT FROM '已退款'), 0) AS net_spend,
    coalesce(sum(price) FILTER (in_ledger AND purchase_status = '部分退款'), 0) AS partly_refunded_spend
FROM lines GROUP BY purchase_month
