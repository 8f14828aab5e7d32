-- Size and keys of the silver tables.
-- uses: order_products_enriched, user_order_history
SELECT 'orders_cleaned' AS table_name, count(*) AS row_count, 9 AS column_count,
       count(DISTINCT order_id) AS distinct_orders, count(DISTINCT user_id) AS distinct_users,
       NULL::BIGINT AS distinct_products
FROM orders_cleaned
UNION ALL
SELECT 'products_enriched', count(*), 8, NULL, NULL, count(DISTINCT product_id)
FROM products_enriched
UNION ALL
SELECT 'user_order_history', count(*), 11, NULL, count(DISTINCT user_id), NULL
FROM user_order_history
UNION ALL
SELECT 'order_products_enriched', count(*), 15,
       count(DISTINCT order_id), count(DISTINCT user_id), count(DISTINCT product_id)
FROM order_products_enriched
