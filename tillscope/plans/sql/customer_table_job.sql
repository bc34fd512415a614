-- One row per id, from the user and the purchase analyses.
-- uses: current_users, high_value_users, user_purchase_profiles, rfm_scores, rule_recommendations
WITH surest AS (
    SELECT id, suggested FROM rule_recommendations
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY confidence DESC, suggested) = 1
)
SELECT id, id IN (SELECT id FROM current_users) AS has_record, age, income, credit_score, province, reg_days,
    coalesce(id IN (SELECT id FROM high_value_users), false) AS high_value,
    coalesce(profiles.purchases, 0) AS purchases, coalesce(spend, 0) AS spend,
    coalesce(refunded_lines, 0) AS refunded_lines, last_date, top_category, top_payment,
    r_score, f_score, m_score, suggested
FROM (SELECT id FROM user_records UNION SELECT id FROM purchase_records)
LEFT JOIN current_users USING (id)
LEFT JOIN user_purchase_profiles profiles USING (id)
LEFT JOIN rfm_scores USING (id)
LEFT JOIN surest USING (id)
WHERE id IS NOT NULL
