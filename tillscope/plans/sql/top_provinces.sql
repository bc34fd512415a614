-- The ten provinces with the most members.
-- uses: high_value_users
SELECT row_number() OVER (ORDER BY n DESC, province NULLS FIRST)::INTEGER AS place, province, n
FROM (SELECT province, count(*) AS n FROM high_value_users GROUP BY ALL)
QUALIFY place <= 10
