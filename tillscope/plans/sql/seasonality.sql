-- Lines by calendar quarter and main category.
-- uses: purchase_lines
SELECT quarter(purchase_date)::INTEGER AS quarter, main_category, count(*) AS n FROM purchase_lines GROUP BY ALL
