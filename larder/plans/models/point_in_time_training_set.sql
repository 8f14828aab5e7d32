-- Products bought before each customer's last order, and whether that order holds them.
-- uses: order_products_enriched
WITH marked AS (
    SELECT order_id, user_id, order_number,
           row_number() OVER (PARTITION BY user_id ORDER BY order_number DESC, order_id DESC) = 1
               AS is_last
    FROM orders_cleaned
), lines AS (
    SELECT l.*, is_last, coalesce(reordered, 0) AS flag
    FROM order_products_enriched l JOIN marked USING (order_id)
), earlier AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS product_lines,
           avg(flag) OVER (PARTITION BY product_id) AS product_reorder_rate,
           avg(flag) OVER (PARTITION BY user_id) AS user_reorder_ratio
    FROM lines WHERE NOT is_last
), users AS (
    SELECT user_id, count(*) AS user_orders, max(order_number)::BIGINT AS latest
    FROM marked WHERE NOT is_last GROUP BY user_id
), last_baskets AS (
    SELECT user_id, list(product_id) AS basket FROM lines WHERE is_last GROUP BY user_id
)
SELECT user_id, product_id, bool_or(list_contains(basket, product_id))::DOUBLE AS label,
       count(DISTINCT order_id) AS pair_orders, user_orders,
       pair_orders / user_orders AS pair_order_share,
       min(latest - order_number) AS orders_since_bought,
       product_lines, user_reorder_ratio, product_reorder_rate
FROM earlier JOIN users USING (user_id) JOIN last_baskets USING (user_id)
GROUP BY user_id, product_id, user_orders, product_lines, user_reorder_ratio, product_reorder_rate
