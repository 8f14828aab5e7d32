-- Each clean order, and whether it is its customer's latest.
-- uses: orders_cleaned
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY order_number DESC, order_id DESC) = 1
           AS is_last
FROM orders_cleaned
