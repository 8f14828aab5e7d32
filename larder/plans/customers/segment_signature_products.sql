-- The ten products with the largest surplus of buyers in each segment.
-- uses: rfm_scores
WITH reach AS (
    SELECT rfm_segment, product_id, product_name, count(DISTINCT user_id) AS buyers,
           sum(count(DISTINCT user_id)) OVER (PARTITION BY product_id) AS all_buyers
    FROM order_products_enriched JOIN rfm_scores USING (user_id)
    GROUP BY rfm_segment, product_id, product_name
), sizes AS (
    SELECT rfm_segment, count(*) AS members, sum(count(*)) OVER () AS everyone
    FROM rfm_scores GROUP BY rfm_segment
)
SELECT rfm_segment,
       row_number() OVER (
           PARTITION BY rfm_segment
           ORDER BY buyers * everyone - all_buyers * members DESC, product_id
       )::INT AS product_rank,
       product_id, buyers, all_buyers * members / everyone AS expected_buyers, product_name
FROM reach JOIN sizes USING (rfm_segment)
WHERE buyers * everyone > all_buyers * members
QUALIFY product_rank <= 10
