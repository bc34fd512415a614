-- Sales at the three levels of the category tree.
-- uses: purchase_lines
SELECT CASE grouping(main_category, category) WHEN 0 THEN 'leaf' WHEN 1 THEN 'main' ELSE 'total' END AS level,
    main_category, category, count(*) AS n_lines, count(DISTINCT id) AS buyers, count(DISTINCT item_id) AS products,
    coalesce(sum(price), 0) AS spend
FROM purchase_lines GROUP BY ROLLUP (main_category, category) HAVING n_lines > 0
