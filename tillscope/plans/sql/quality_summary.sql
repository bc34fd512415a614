-- The quality report as one row, with absent activity flags added to the invalid ones.
-- uses: quality_report
SELECT
    max(n) FILTER (metric = 'id') AS missing_id,
    max(n) FILTER (metric = 'event_time') AS missing_event_time,
    max(n) FILTER (metric = 'age') AS missing_age,
    max(n) FILTER (metric = 'income') AS missing_income,
    max(n) FILTER (metric = 'credit_score') AS missing_credit_score,
    max(n) FILTER (metric = 'is_active') AS missing_is_active,
    max(n) FILTER (metric = 'registration_date') AS missing_registration_date,
    max(n) FILTER (metric = 'chinese_address') AS missing_chinese_address,
    max(n) FILTER (metric = 'purchase_history') AS missing_purchase_history,
    max(n) FILTER (metric = 'age_outliers') AS age_outliers,
    max(n) FILTER (metric = 'low_credit') AS low_credit,
    max(n) FILTER (metric = 'negative_income') AS negative_income,
    max(n) FILTER (metric = 'invalid_boolean')
        + (SELECT count(*) FROM user_records WHERE is_active IS NULL) AS invalid_boolean,
    max(n) FILTER (metric = 'invalid_date') AS invalid_date
FROM quality_report
