-- The orders with each number, and the share of them that another order followed.
-- uses: order_products_enriched, last_orders
SELECT order_number, count(*) AS orders, count(*) FILTER (NOT is_last) AS followed_orders,
       avg((NOT is_last)::INT) AS retention_rate, avg(days_since_prior_order) AS avg_gap_days,
       avg_basket_size, reorder_rate
FROM last_orders
LEFT JOIN (
    SELECT order_number, count(*) / count(DISTINCT order_id) AS avg_basket_size,
           sum(reordered) / count(*) AS reorder_rate
    FROM order_products_enriched GROUP BY order_number
) USING (order_number)
GROUP BY order_number, avg_basket_size, reorder_rate
