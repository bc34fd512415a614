-- The cleaned values of each user's latest record.
-- uses: clean_users, parsed_dates
WITH latest AS (
    SELECT user_records.*, day AS record_date
    FROM user_records LEFT JOIN parsed_dates ON text = event_time
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY day DESC NULLS LAST, event_time DESC NULLS LAST,
        age DESC NULLS LAST, income DESC NULLS LAST, credit_score DESC NULLS LAST, is_active DESC NULLS LAST,
        registration_date DESC NULLS LAST, chinese_address DESC NULLS LAST, purchase_history DESC NULLS LAST) = 1
), derived AS (
    SELECT DISTINCT chinese_address, purchase_history, province, avg_purchase, purchase_freq FROM clean_users
)
SELECT id, record_date, day AS registered, CASE WHEN age BETWEEN 18 AND 100 THEN age END AS age,
    CASE WHEN income < 0 THEN 0 ELSE income END AS income, credit_score, province,
    (DATE '2025-01-01' - day)::INTEGER AS reg_days, avg_purchase, purchase_freq
FROM latest
JOIN derived ON latest.chinese_address IS NOT DISTINCT FROM derived.chinese_address
    AND latest.purchase_history IS NOT DISTINCT FROM derived.purchase_history
LEFT JOIN parsed_dates ON text = registration_date
