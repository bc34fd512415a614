-- The day that each time or date text of the raw tables stands for. Unreadable texts are absent or null.
WITH texts AS (
    SELECT event_time AS text FROM user_records
    UNION SELECT registration_date FROM user_records
    UNION SELECT event_time FROM purchase_records
), parts AS (
    SELECT text, regexp_extract(
        regexp_replace(text, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g'),
        '(?s)^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[ T].*)?)?)?$', ['y', 'm', 'd']) AS part
    FROM texts
)
SELECT text,
    try_cast(
        concat_ws('-', part.y, coalesce(nullif(part.m, ''), '1'), coalesce(nullif(part.d, ''), '1')) AS DATE) AS day
FROM parts
WHERE part.y NOT IN ('', '0000')
