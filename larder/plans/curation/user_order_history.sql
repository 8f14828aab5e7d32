-- Each customer's clean orders, summarised.
-- uses: orders_cleaned
SELECT user_id, count(*) AS total_orders, max(order_number) AS max_order_number,
       min(order_dow) AS first_order_dow, max(order_dow) AS last_order_dow,
       avg(order_hour_of_day) AS avg_order_hour,
       max(days_since_prior_order) AS max_days_between_orders,
       avg(days_since_prior_order) AS avg_days_between_orders,
       CASE WHEN total_orders >= 20 THEN 'VERY_ACTIVE' WHEN total_orders >= 10 THEN 'ACTIVE'
            WHEN total_orders >= 5 THEN 'MODERATE' ELSE 'LOW' END AS user_activity_level,
       CASE WHEN avg_order_hour < 10 THEN 'MORNING' WHEN avg_order_hour < 17 THEN 'AFTERNOON'
            ELSE 'EVENING' END AS ordering_preference
FROM orders_cleaned
GROUP BY user_id
