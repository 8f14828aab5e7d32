-- The customer-product feature table.
-- uses: product_features
WITH pairs AS (
    SELECT product_id, user_id, count(*) AS user_product_order_count,
           sum(reordered)::BIGINT AS user_product_reorders,
           avg(add_to_cart_order) AS user_product_avg_cart_position,
           max(order_number) AS user_product_last_order_number,
           sum(reordered) / count(*) AS user_product_reorder_rate,
           row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, product_id)::INT
               AS product_rank_for_user
    FROM order_products_enriched
    GROUP BY product_id, user_id
)
SELECT pairs.*, (product_rank_for_user <= 3)::INT AS is_favorite_product,
       product_name, aisle_name, department_name, product_reorder_rate
FROM pairs JOIN product_features USING (product_id)
