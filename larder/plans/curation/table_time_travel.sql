-- The orders after three deliveries, and whether later ones changed them.
-- uses: orders_upsert
WITH early_changes AS (
    FROM valid_order_changes
    WHERE delivery_no IN (SELECT DISTINCT delivery_no FROM order_feed ORDER BY 1 LIMIT 3)
), earlier AS (
    SELECT order_id, user_id, order_number, order_dow, order_hour_of_day, days_since_prior_order,
           change_id
    FROM (FROM orders_cleaned UNION ALL BY NAME FROM early_changes)
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
    ) = 1
)
SELECT e.*, e.change_id IS DISTINCT FROM u.change_id AS changed_since
FROM earlier e JOIN orders_upsert u USING (order_id)
