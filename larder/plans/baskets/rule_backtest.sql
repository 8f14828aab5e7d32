-- Strong rules of the earlier orders, and their counts in the customers' last orders.
-- uses: basket_items, last_orders
WITH items AS (
    SELECT order_id, product_id, is_last,
           count(*) FILTER (NOT is_last) OVER (PARTITION BY product_id) AS mined,
           count(*) FILTER (is_last) OVER (PARTITION BY product_id) AS tested,
           count(DISTINCT order_id) FILTER (NOT is_last) OVER () AS all_mined,
           count(DISTINCT order_id) FILTER (is_last) OVER () AS all_tested
    FROM basket_items JOIN last_orders USING (order_id)
), pairs AS (
    SELECT a.product_id AS product_a_id, b.product_id AS product_b_id, a.all_mined, a.all_tested,
           a.mined AS mined_a, b.mined AS mined_b, a.tested AS chances, b.tested AS tested_b,
           count(*) FILTER (NOT a.is_last) AS pair_count, count(*) FILTER (a.is_last) AS attached
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
)
SELECT product_a_id, product_b_id, pair_count / mined_a AS confidence_a_to_b,
       pair_count * all_mined / (mined_a * mined_b) AS lift, chances, attached,
       attached / nullif(chances, 0) AS attach_rate,
       attached * all_tested / nullif(chances * tested_b, 0) AS observed_lift
FROM pairs
WHERE pair_count > 0 AND 1000 * pair_count >= all_mined AND 5 * pair_count >= mined_a
  AND 2 * pair_count * all_mined >= 3 * mined_a * mined_b
