-- One row per user record and quality check, with whether the record fails it.
-- uses: parsed_dates
SELECT event_time, unnest([
    {check_name: 'missing', metric: 'id', failed: id IS NULL},
    {check_name: 'missing', metric: 'event_time', failed: coalesce(event_time, '') = ''},
    {check_name: 'missing', metric: 'age', failed: age IS NULL},
    {check_name: 'missing', metric: 'income', failed: income IS NULL},
    {check_name: 'missing', metric: 'credit_score', failed: credit_score IS NULL},
    {check_name: 'missing', metric: 'is_active', failed: coalesce(is_active, '') = ''},
    {check_name: 'missing', metric: 'registration_date', failed: coalesce(registration_date, '') = ''},
    {check_name: 'missing', metric: 'chinese_address', failed: coalesce(chinese_address, '') = ''},
    {check_name: 'missing', metric: 'purchase_history', failed: coalesce(purchase_history, '') = ''},
    {check_name: 'outlier', metric: 'age_outliers', failed: age < 18 OR age > 100},
    {check_name: 'outlier', metric: 'low_credit', failed: credit_score < 300},
    {check_name: 'outlier', metric: 'negative_income', failed: income < 0},
    {check_name: 'type', metric: 'invalid_boolean',
        failed: NOT regexp_full_match(lower(is_active), '[[:space:]]*(true|t|yes|y|1|false|f|no|n|0)[[:space:]]*')},
    {check_name: 'type', metric: 'invalid_date', failed: day IS NULL}
], recursive := true)
FROM user_records LEFT JOIN parsed_dates ON text = registration_date
