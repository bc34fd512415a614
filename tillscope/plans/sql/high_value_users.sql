-- The high-value segment and its cuts.
-- uses: segment_members
SELECT id, income, credit_score, reg_days, province, income_cut, credit_cut, reg_days_cut FROM segment_members
