-- The members in each pair of an income bin and a credit bin.
-- uses: high_value_users, segment_bins
SELECT i.bin AS income_bin, c.bin AS credit_bin, count(*) AS n
FROM high_value_users
JOIN segment_bins i ON i.column_name = 'income' AND income >= i.lo AND (income < i.hi OR i.bin = 15)
JOIN segment_bins c ON c.column_name = 'credit_score' AND credit_score >= c.lo AND (credit_score < c.hi OR c.bin = 15)
GROUP BY ALL
