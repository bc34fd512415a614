-- Each user's details from every day on which they changed.
-- uses: parsed_dates
WITH days AS (
    SELECT id, day AS valid_from, {
        age: CASE WHEN age BETWEEN 18 AND 100 THEN age END,
        income: CASE WHEN income < 0 THEN 0 ELSE income END,
        credit_score: credit_score,
        province: regexp_extract(chinese_address, '^([^\n\r\x{85}\x{2028}\x{2029}]*?省)', 1)
    } AS details
    FROM user_records JOIN parsed_dates ON text = event_time
    WHERE id IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY event_time DESC,
        age DESC NULLS LAST, income DESC NULLS LAST, credit_score DESC NULLS LAST, is_active DESC NULLS LAST,
        registration_date DESC NULLS LAST, chinese_address DESC NULLS LAST) = 1
), changes AS (
    SELECT * FROM days QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY id ORDER BY valid_from)
)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to, details.* FROM changes
