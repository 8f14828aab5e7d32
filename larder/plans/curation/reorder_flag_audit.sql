-- Lines whose reorder flag differs from what earlier orders show.
-- uses: order_products_enriched
SELECT order_id, user_id, product_id, order_number, reordered,
       (rank() OVER (PARTITION BY user_id, product_id ORDER BY order_number) > 1)::INT
           AS expected_reordered
FROM order_products_enriched
QUALIFY reordered IS DISTINCT FROM expected_reordered
