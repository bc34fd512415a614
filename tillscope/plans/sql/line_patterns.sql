-- The frequent patterns over single lines, found by following each user's earliest match.
-- uses: user_sequences
WITH RECURSIVE steps AS (
    SELECT dense_rank() OVER (ORDER BY id) AS buyer, main_category AS item, step_no,
        lag(step_no, 1, 0) OVER (PARTITION BY id, main_category ORDER BY step_no) AS same_item_before
    FROM user_sequences
), matches AS (
    SELECT buyer, []::VARCHAR[] AS items, 0::BIGINT AS reached, count(*) OVER () AS total FROM steps GROUP BY buyer
    UNION ALL
    SELECT m.buyer, list_append(items, item), step_no, total
    FROM matches m JOIN steps s ON s.buyer = m.buyer AND reached >= same_item_before AND reached < step_no
    WHERE len(items) < 5
    QUALIFY count(*) OVER (PARTITION BY items, item) / total >= 0.005
)
SELECT items, count(*) AS freq, total FROM matches WHERE len(items) > 0 GROUP BY ALL
