-- Each order's products and names.
-- uses: order_products_enriched
SELECT order_id, list(product_id ORDER BY product_id) AS products,
       list(product_name ORDER BY product_id) AS product_names, count(*)::INT AS basket_size
FROM order_products_enriched
GROUP BY order_id
