-- Every line as a numbered step of its user.
-- uses: purchase_lines
SELECT id,
    row_number() OVER (
        PARTITION BY id ORDER BY purchase_date NULLS FIRST, purchase_id, item_pos, main_category) AS step_no,
    purchase_id, purchase_date, main_category
FROM purchase_lines
