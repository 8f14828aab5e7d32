-- The raw orders and the feed, matched by column name.
SELECT order_id, user_id, order_number, order_dow, order_hour_of_day, days_since_prior_order,
       eval_set, change_id, delivery_no, changed_at
FROM (FROM grocery_orders UNION ALL BY NAME FROM order_feed)
