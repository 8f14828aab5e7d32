-- Each order's newest valid version.
-- uses: orders_cleaned, valid_order_changes
SELECT order_id, user_id, order_number, order_dow, order_hour_of_day, days_since_prior_order,
       change_id
FROM (FROM orders_cleaned UNION ALL BY NAME FROM valid_order_changes)
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
) = 1
