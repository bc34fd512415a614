-- The cuts and the number of members at six levels of strictness.
-- uses: segment_candidates
WITH cuts AS (
    SELECT unnest([5, 10, 20, 30, 40, 50]) AS top_percent,
        unnest(quantile_disc(income, [0.95, 0.9, 0.8, 0.7, 0.6, 0.5])) AS income_cut,
        unnest(quantile_disc(credit_score, [0.95, 0.9, 0.8, 0.7, 0.6, 0.5])) AS credit_cut,
        unnest(quantile_disc(reg_days, [0.05, 0.1, 0.2, 0.3, 0.4, 0.5])) AS reg_days_cut
    FROM segment_candidates
)
SELECT cuts.*, count(income) AS members
FROM cuts
LEFT JOIN segment_candidates ON income >= income_cut AND credit_score >= credit_cut AND reg_days <= reg_days_cut
GROUP BY ALL
