-- The smallest row of each order id, if it is valid.
SELECT order_id, user_id, order_number, order_dow, order_hour_of_day,
       coalesce(days_since_prior_order, 0) AS days_since_prior_order,
       eval_set, 'CLEAN' AS quality_status
FROM (
    SELECT * FROM grocery_orders
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY user_id, order_number, order_dow, order_hour_of_day,
                 days_since_prior_order, eval_set
    ) = 1
)
WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND order_number IS NOT NULL
  AND order_dow BETWEEN 0 AND 6 AND order_hour_of_day BETWEEN 0 AND 23
