-- The digits after the price field's name, and the parsed price.
-- uses: clean_users
SELECT id, try_cast(regexp_extract(purchase_history, '"average_price":([0-9]+)', 1) AS DOUBLE) AS text_price,
    avg_purchase AS parsed_price
FROM clean_users
