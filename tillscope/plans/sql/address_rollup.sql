-- Records and high-value members per region, city and district.
-- uses: segment_members
WITH counted AS (
    SELECT chinese_address, 1 AS record, 0 AS member FROM user_records
    UNION ALL SELECT chinese_address, 0, 1 FROM segment_members
), cut AS (
    SELECT record, member,
        list_filter(string_split(chinese_address, chr(10)), lambda part: regexp_matches(part, '[省市区]'))[1] AS line,
        regexp_extract_all(regexp_replace(line, '[ \x{3000}]', '', 'g'), '[^省市区]*[省市区]') AS pieces
    FROM counted
), placed AS (
    SELECT record, member,
        CASE WHEN regexp_matches(pieces[1], '(省|自治区|市)$') THEN pieces[1] END AS region,
        CASE WHEN region LIKE '%市' THEN 1 WHEN region IS NOT NULL THEN 2 END AS city_place,
        CASE WHEN pieces[city_place] LIKE '%市' THEN pieces[city_place] END AS city,
        CASE WHEN city IS NOT NULL AND pieces[city_place + 1] LIKE '%区' THEN pieces[city_place + 1] END AS district
    FROM cut
)
SELECT CASE grouping(city, district) WHEN 3 THEN 'region' WHEN 1 THEN 'city' ELSE 'district' END AS level,
    region, city, district, sum(record)::BIGINT AS n_records, sum(member)::BIGINT AS members
FROM placed GROUP BY region, ROLLUP (city, district)
