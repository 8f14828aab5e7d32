-- The baskets that each two products share.
-- uses: basket_items
SELECT a.product_id AS product_a_id, b.product_id AS product_b_id, count(*) AS pair_count
FROM basket_items a JOIN basket_items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL
