-- Uniqueness and skew of the raw tables' keys.
-- uses: all_order_lines
WITH per_key (table_name, key_name, n) AS (
    SELECT 'orders', 'order_id', count(*) FROM grocery_orders GROUP BY order_id
    UNION ALL SELECT 'orders', 'user_id', count(*) FROM grocery_orders GROUP BY user_id
    UNION ALL SELECT 'order_products', 'order_id', count(*) FROM all_order_lines GROUP BY order_id
    UNION ALL
    SELECT 'order_products', 'product_id', count(*) FROM all_order_lines GROUP BY product_id
    UNION ALL
    SELECT 'order_products', 'order_id,product_id', count(*)
    FROM all_order_lines GROUP BY order_id, product_id
    UNION ALL SELECT 'products', 'product_id', count(*) FROM products GROUP BY product_id
), profiled (table_name, key_name) AS (
    VALUES ('orders', 'order_id'), ('orders', 'user_id'), ('order_products', 'order_id'),
           ('order_products', 'product_id'), ('order_products', 'order_id,product_id'),
           ('products', 'product_id')
)
SELECT table_name, key_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS distinct_keys,
       row_count - distinct_keys AS surplus_rows, avg(n) AS rows_per_key, max(n) AS max_rows_per_key
FROM profiled LEFT JOIN per_key USING (table_name, key_name)
GROUP BY table_name, key_name
