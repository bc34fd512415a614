-- The cuts of each province and the candidates that pass them.
-- uses: segment_candidates
SELECT province, count(*) AS candidates, income_cut, credit_cut, reg_days_cut,
    count(*) FILTER (income >= income_cut AND credit_score >= credit_cut AND reg_days <= reg_days_cut) AS members
FROM (
    SELECT *, quantile_disc(income, 0.8) OVER peers AS income_cut,
        quantile_disc(credit_score, 0.8) OVER peers AS credit_cut,
        quantile_disc(reg_days, 0.2) OVER peers AS reg_days_cut
    FROM segment_candidates WINDOW peers AS (PARTITION BY province)
)
GROUP BY ALL
