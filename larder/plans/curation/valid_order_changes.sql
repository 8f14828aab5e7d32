-- The feed's valid changes, with the missing gap filled.
SELECT * REPLACE (coalesce(days_since_prior_order, 0) AS days_since_prior_order)
FROM order_feed
WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND order_number IS NOT NULL
  AND order_dow BETWEEN 0 AND 6 AND order_hour_of_day BETWEEN 0 AND 23
