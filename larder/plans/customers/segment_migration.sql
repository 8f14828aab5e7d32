-- Customers by their segment before and after the order feed.
-- uses: rfm_scores, orders_upsert
WITH habits AS (
    SELECT user_id, count(*) AS n,
           last(days_since_prior_order ORDER BY order_number, order_id) AS gap
    FROM orders_upsert GROUP BY user_id
), baskets AS (
    SELECT user_id, count(*) / count(DISTINCT order_id) AS basket
    FROM all_order_lines JOIN orders_upsert USING (order_id)
    JOIN products_enriched USING (product_id)
    GROUP BY user_id
), refreshed AS (
    SELECT user_id,
           CASE WHEN gap <= 14 AND n >= 30 AND basket >= 15 THEN 'CHAMPIONS'
                WHEN gap <= 14 AND n >= 15 THEN 'LOYAL' WHEN gap <= 14 THEN 'PROMISING'
                WHEN gap <= 21 THEN 'POTENTIAL' WHEN n >= 30 THEN 'AT_RISK'
                WHEN n >= 15 THEN 'NEED_ATTENTION' ELSE 'HIBERNATING' END AS segment
    FROM habits JOIN baskets USING (user_id)
), moves AS (
    SELECT coalesce(rfm_segment, 'NONE') AS segment_before,
           coalesce(segment, 'NONE') AS segment_after, count(*) AS customers
    FROM rfm_scores FULL JOIN refreshed USING (user_id)
    GROUP BY ALL
)
SELECT *, 100 * customers / sum(customers) OVER (PARTITION BY segment_before) AS pct_of_before
FROM moves
