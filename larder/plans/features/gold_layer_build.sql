-- Size and keys of the feature tables.
-- uses: user_features, user_product_features
SELECT 'user_features' AS table_name, count(*) AS row_count, 26 AS column_count,
       count(DISTINCT user_id) AS distinct_users, NULL::BIGINT AS distinct_products,
       NULL::BIGINT AS favorite_rows
FROM user_features
UNION ALL
SELECT 'product_features', count(*), 15, NULL, count(DISTINCT product_id), NULL
FROM product_features
UNION ALL
SELECT 'user_product_features', count(*), 14, count(DISTINCT user_id), count(DISTINCT product_id),
       count(*) FILTER (is_favorite_product = 1)
FROM user_product_features
