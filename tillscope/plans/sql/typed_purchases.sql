-- Every purchase record with its text read into typed columns, and its labels.
-- uses: parsed_dates
SELECT purchase_id, id, day AS purchase_date,
    CASE WHEN json_type(doc, '$.average_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (doc ->> '$.average_price')::DOUBLE END AS average_price,
    doc ->> '$.category' AS stated_category,
    CASE WHEN json_type(doc, '$.items') = 'ARRAY' THEN list_transform(json_extract(doc, '$.items[*]'), lambda item:
        CASE WHEN json_type(item, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(item ->> '$.id' AS BIGINT) END)
    END AS item_ids,
    payment_method, purchase_status, received_at
FROM (SELECT *, CASE WHEN json_valid(purchase_history) THEN purchase_history END AS doc FROM purchase_records)
LEFT JOIN parsed_dates ON text = event_time
