-- Demand by every subset of department, weekday and hour.
-- uses: order_products_enriched
SELECT grouping(department_name) = 0 AS by_department, grouping(order_dow) = 0 AS by_dow,
       grouping(order_hour_of_day) = 0 AS by_hour, department_name, order_dow, order_hour_of_day,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       count(*) FILTER (reordered = 1) / count(*) AS reorder_rate
FROM order_products_enriched
GROUP BY CUBE (department_name, order_dow, order_hour_of_day)
HAVING count(*) > 0
