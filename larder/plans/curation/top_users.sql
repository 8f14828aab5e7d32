-- The ten customers with the most orders.
-- uses: user_order_history
SELECT row_number() OVER (ORDER BY total_orders DESC, user_id)::INT AS user_rank,
       user_id, total_orders, avg_days_between_orders, user_activity_level, ordering_preference
FROM user_order_history
QUALIFY user_rank <= 10
