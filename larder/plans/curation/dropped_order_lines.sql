-- The lines that enrichment loses, and why.
-- uses: all_order_lines, orders_cleaned
SELECT * FROM (
    SELECT order_id, product_id, add_to_cart_order, reordered, source,
           CASE WHEN order_id IS NULL OR product_id IS NULL THEN 'NULL_ID'
                WHEN NOT EXISTS (FROM grocery_orders o WHERE o.order_id = l.order_id)
                    THEN 'UNKNOWN_ORDER'
                WHEN NOT EXISTS (FROM orders_cleaned o WHERE o.order_id = l.order_id)
                    THEN 'REJECTED_ORDER'
                WHEN NOT EXISTS (FROM products p WHERE p.product_id = l.product_id)
                    THEN 'UNKNOWN_PRODUCT' END AS reason
    FROM all_order_lines l
)
WHERE reason IS NOT NULL
