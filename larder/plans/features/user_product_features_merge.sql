-- The features over all lines, and in which deliveries each pair has lines.
-- uses: user_product_features
WITH actions AS (
    SELECT user_id, product_id,
           CASE WHEN bool_and(source = 'train') THEN 'INSERTED'
                WHEN bool_or(source = 'train') THEN 'UPDATED' ELSE 'KEPT' END AS merge_action
    FROM all_order_lines JOIN orders_cleaned USING (order_id)
    GROUP BY user_id, product_id
)
SELECT user_id, product_id, user_product_order_count, user_product_reorders,
       user_product_avg_cart_position, user_product_last_order_number, user_product_reorder_rate,
       product_rank_for_user, is_favorite_product, merge_action
FROM user_product_features JOIN actions USING (user_id, product_id)
