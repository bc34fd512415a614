-- The number of purchase records with each defect.
-- uses: typed_purchases
SELECT
    unnest([
        'rows', 'repeated_rows', 'null_user', 'unknown_user', 'invalid_date', 'no_items', 'missing_payment', 'late'
    ]) AS metric,
    unnest([
        count(*),
        count(*) - count(DISTINCT purchase_id),
        count(*) FILTER (id IS NULL),
        count(*) FILTER (id IS NOT NULL AND NOT EXISTS (FROM user_records u WHERE u.id = p.id)),
        count(*) FILTER (purchase_date IS NULL),
        count(*) FILTER (coalesce(len(item_ids), 0) = 0),
        count(*) FILTER (coalesce(payment_method, '') = ''),
        count(*) FILTER (received_at::DATE - purchase_date > 1)
    ]) AS n
FROM typed_purchases p
