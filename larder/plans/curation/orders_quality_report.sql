-- Ten checks on the raw orders.
WITH checks (check_name, column_name, bad_rows) AS (
    SELECT 'NULLS', name, value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM grocery_orders) ON COLUMNS(*))
    UNION ALL
    SELECT 'DUPLICATES', 'order_id', coalesce(sum(copies - 1), 0)::BIGINT
    FROM (SELECT count(*) AS copies FROM grocery_orders GROUP BY order_id)
    UNION ALL
    SELECT 'OUT_OF_RANGE', 'order_dow', count(*)
    FROM grocery_orders WHERE order_dow NOT BETWEEN 0 AND 6
    UNION ALL
    SELECT 'OUT_OF_RANGE', 'order_hour_of_day', count(*)
    FROM grocery_orders WHERE order_hour_of_day NOT BETWEEN 0 AND 23
)
SELECT *, 100 * bad_rows / (SELECT nullif(count(*), 0) FROM grocery_orders) AS bad_pct,
       bad_rows = 0 AS passed
FROM checks
