-- Each user record's converted values and the checks that it fails.
-- uses: parsed_dates
SELECT id, age, income, credit_score,
    CASE WHEN regexp_full_match(lower(is_active), '[[:space:]]*(true|t|yes|y|1)[[:space:]]*') THEN true
        WHEN regexp_full_match(lower(is_active), '[[:space:]]*(false|f|no|n|0)[[:space:]]*') THEN false END AS active,
    day AS registered,
    concat_ws(',',
        CASE WHEN age < 18 OR age > 100 THEN 'age_outliers' END,
        CASE WHEN credit_score < 300 THEN 'low_credit' END,
        CASE WHEN income < 0 THEN 'negative_income' END,
        CASE WHEN is_active IS NOT NULL AND active IS NULL THEN 'invalid_boolean' END,
        CASE WHEN day IS NULL THEN 'invalid_date' END) AS problems,
    problems = '' AS accepted
FROM user_records LEFT JOIN parsed_dates ON text = registration_date
