-- The size of the customer-product matrix.
-- uses: user_product_features
SELECT count(*) AS pairs, count(DISTINCT user_id) AS distinct_users,
       count(DISTINCT product_id) AS distinct_products,
       count(*) FILTER (is_favorite_product = 1) AS favorite_rows
FROM user_product_features
