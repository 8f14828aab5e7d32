-- The distinct products of each order.
-- uses: order_products_enriched
SELECT DISTINCT order_id, user_id, product_id FROM order_products_enriched
