-- Strong rules within each segment's own baskets.
-- uses: basket_items, rfm_scores
WITH items AS (
    SELECT rfm_segment, order_id, product_id,
           count(*) OVER (PARTITION BY rfm_segment, product_id) AS held,
           count(DISTINCT order_id) OVER (PARTITION BY rfm_segment) AS n
    FROM basket_items JOIN rfm_scores USING (user_id)
)
SELECT a.rfm_segment, a.product_id AS product_a_id, b.product_id AS product_b_id,
       a.n AS segment_baskets, count(*) AS pair_count, count(*) / a.n AS support,
       count(*) / a.held AS confidence_a_to_b, count(*) * a.n / (a.held * b.held) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.rfm_segment, a.product_id, b.product_id, a.n, a.held, b.held
HAVING 1000 * count(*) >= a.n AND 5 * count(*) >= a.held
   AND 2 * count(*) * a.n >= 3 * a.held * b.held
