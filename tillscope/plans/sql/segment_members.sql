-- The candidates that pass the exact cuts, with all their columns.
-- uses: segment_candidates
SELECT *, quantile_disc(income, 0.8) OVER () AS income_cut, quantile_disc(credit_score, 0.8) OVER () AS credit_cut,
    quantile_disc(reg_days, 0.2) OVER () AS reg_days_cut
FROM segment_candidates
QUALIFY income >= income_cut AND credit_score >= credit_cut AND reg_days <= reg_days_cut
