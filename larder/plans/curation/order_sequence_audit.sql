-- Customers with skipped or repeated order numbers.
-- uses: orders_cleaned
WITH users AS (
    SELECT user_id, count(*) AS total_orders, max(order_number) AS max_order_number,
           list(DISTINCT order_number) AS numbers
    FROM orders_cleaned GROUP BY user_id
), audited AS (
    SELECT user_id, total_orders, max_order_number,
           greatest(max_order_number, 0) - len([n FOR n IN numbers IF n >= 1]) AS missing_numbers,
           list_min([n FOR n IN generate_series(1, least(max_order_number, total_orders + 1))
                     IF NOT list_contains(numbers, n)])::INT AS first_missing_number,
           total_orders - len(numbers) AS repeated_numbers
    FROM users
)
SELECT * FROM audited WHERE missing_numbers > 0 OR repeated_numbers > 0
