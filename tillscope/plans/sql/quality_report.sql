-- The number of user records that fail each check.
-- uses: check_outcomes
SELECT check_name, metric, count(*) FILTER (failed) AS n FROM check_outcomes GROUP BY ALL
