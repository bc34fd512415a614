-- The leaf categories of each user.
-- uses: user_baskets
SELECT 0 AS part, categories AS items FROM user_baskets
