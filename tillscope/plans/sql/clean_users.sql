-- Every user record, repaired and with its derived columns.
-- uses: parsed_dates
SELECT id, event_time,
    CASE WHEN age BETWEEN 18 AND 100 THEN age END AS age,
    CASE WHEN income < 0 THEN 0 ELSE income END AS income,
    credit_score, is_active, registration_date, chinese_address, purchase_history,
    CASE WHEN json_type(doc, '$.average_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (doc ->> '$.average_price')::DOUBLE END AS avg_purchase,
    CASE WHEN json_type(doc, '$.purchase_frequency') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '$.purchase_frequency' AS INTEGER) END AS purchase_freq,
    regexp_extract(chinese_address, '^([^\n\r\x{85}\x{2028}\x{2029}]*?省)', 1) AS province,
    (DATE '2025-01-01' - day)::INTEGER AS reg_days
FROM (SELECT *, CASE WHEN json_valid(purchase_history) THEN purchase_history END AS doc FROM user_records)
LEFT JOIN parsed_dates ON text = registration_date
