-- Rows lost at each cleaning step.
-- uses: orders_cleaned
WITH survivors AS (
    SELECT * FROM grocery_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY user_id, order_number) = 1
), counts AS (
    SELECT (SELECT count(*) FROM grocery_orders) AS initial_rows, count(*) AS distinct_rows,
           count(*) FILTER (order_id IS NULL OR user_id IS NULL OR order_number IS NULL) AS no_id,
           (SELECT count(*) FROM orders_cleaned) AS final_rows
    FROM survivors
)
SELECT initial_rows, initial_rows - distinct_rows AS duplicates_removed, no_id AS null_ids_removed,
       distinct_rows - no_id - final_rows AS bad_range_removed, final_rows,
       100 * final_rows / nullif(initial_rows, 0) AS clean_rate_pct
FROM counts
