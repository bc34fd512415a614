-- The main categories of consecutive steps.
-- uses: user_sequences
SELECT *, n / sum(n) OVER (PARTITION BY from_category) AS probability
FROM (
    SELECT a.main_category AS from_category, b.main_category AS to_category, count(*) AS n
    FROM user_sequences a JOIN user_sequences b ON a.id IS NOT DISTINCT FROM b.id AND b.step_no = a.step_no + 1
    GROUP BY ALL
)
