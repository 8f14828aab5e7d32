-- Each line of a clean order and a known product.
-- uses: all_order_lines, orders_cleaned, products_enriched
SELECT order_id, user_id, product_id, product_name, aisle_id, aisle_name,
       department_id, department_name, add_to_cart_order, reordered,
       order_number, order_dow, order_hour_of_day, days_since_prior_order
FROM all_order_lines
JOIN orders_cleaned USING (order_id)
JOIN products_enriched USING (product_id)
