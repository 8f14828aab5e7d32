-- Pairs in at least one basket in a thousand.
-- uses: pair_counts
SELECT product_a_id, a.product_name AS product_a, product_b_id, b.product_name AS product_b,
       pair_count, pair_count / (SELECT count(DISTINCT order_id) FROM basket_items) AS support
FROM pair_counts
JOIN products_enriched a ON a.product_id = product_a_id
JOIN products_enriched b ON b.product_id = product_b_id
WHERE 1000 * pair_count >= (SELECT count(DISTINCT order_id) FROM basket_items)
