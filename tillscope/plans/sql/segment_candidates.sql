-- The cleaned records that compete for the high-value segment.
-- uses: clean_users
SELECT * FROM clean_users WHERE isfinite(income) AND income > 0
