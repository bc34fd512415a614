-- The cuts, size and turnover of the high-value segment at each month's end.
-- uses: parsed_dates
WITH months AS (
    SELECT last_day(start) AS as_of FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS starts(start)
), latest AS (
    SELECT as_of, user_records.*
    FROM user_records JOIN parsed_dates ON text = event_time JOIN months ON day <= as_of
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY day DESC, event_time DESC,
        age DESC NULLS LAST, income DESC NULLS LAST, credit_score DESC NULLS LAST, is_active DESC NULLS LAST,
        registration_date DESC NULLS LAST, chinese_address DESC NULLS LAST, purchase_history DESC NULLS LAST) = 1
), ranked AS (
    SELECT as_of, id, quantile_disc(income, 0.8) OVER same_month AS income_cut,
        quantile_disc(credit_score, 0.8) OVER same_month AS credit_cut,
        quantile_disc((as_of - day)::INTEGER, 0.2) OVER same_month AS reg_days_cut,
        income >= income_cut AND credit_score >= credit_cut AND as_of - day <= reg_days_cut AS member
    FROM latest LEFT JOIN parsed_dates ON text = registration_date
    WHERE isfinite(income) AND income > 0
    WINDOW same_month AS (PARTITION BY as_of)
), monthly AS (
    SELECT as_of, count(id) AS candidates, income_cut, credit_cut, reg_days_cut,
        coalesce(list(id) FILTER (member), []) AS ids
    FROM months LEFT JOIN ranked USING (as_of) GROUP BY ALL
)
SELECT * EXCLUDE (ids, earlier), len(ids) AS members, len(ids) - len(list_intersect(ids, earlier)) AS entered,
    len(earlier) - len(list_intersect(ids, earlier)) AS exited
FROM (SELECT *, lag(ids, 1, []) OVER (ORDER BY as_of) AS earlier FROM monthly)
