-- Each line with its label and the 17 model inputs.
-- uses: user_features, user_product_features
SELECT user_id, product_id, order_id, order_number, coalesce(reordered, 0)::DOUBLE AS label,
       user_product_order_count,
       coalesce(user_product_avg_cart_position, 0) AS user_product_avg_cart_position,
       is_favorite_product, u.total_orders, avg_basket_size,
       rfm_recency_score, rfm_frequency_score, rfm_monetary_score, product_diversity_score,
       coalesce(user_reorder_ratio, 0) AS user_reorder_ratio, avg_order_dow, avg_order_hour,
       total_times_ordered, unique_users_ordered,
       coalesce(p.product_reorder_rate, 0) AS product_reorder_rate,
       coalesce(avg_cart_position, 0) AS avg_cart_position, popularity_rank
FROM order_products_enriched
JOIN user_product_features USING (user_id, product_id)
JOIN user_features u USING (user_id)
JOIN product_features p USING (product_id)
