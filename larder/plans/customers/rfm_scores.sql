-- Each buying customer's three scores and segment.
-- uses: order_products_enriched
WITH habits AS (
    SELECT user_id, count(*) AS total_orders,
           last(days_since_prior_order ORDER BY order_number, order_id) AS recency_days
    FROM orders_cleaned GROUP BY user_id
), baskets AS (
    SELECT user_id, count(*) / count(DISTINCT order_id) AS avg_basket_size
    FROM order_products_enriched GROUP BY user_id
), scored AS (
    SELECT user_id, recency_days, total_orders, avg_basket_size,
           1 + len([b FOR b IN [7, 14, 21, 30] IF recency_days <= b])::INT AS r,
           1 + len([b FOR b IN [50, 30, 15, 5] IF total_orders >= b])::INT AS f,
           1 + len([b FOR b IN [20, 15, 10, 5] IF avg_basket_size >= b])::INT AS m
    FROM habits JOIN baskets USING (user_id)
)
SELECT user_id, recency_days, total_orders, avg_basket_size,
       r AS rfm_recency_score, f AS rfm_frequency_score, m AS rfm_monetary_score,
       CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'CHAMPIONS' WHEN r >= 4 AND f >= 3 THEN 'LOYAL'
            WHEN r >= 4 THEN 'PROMISING' WHEN r = 3 THEN 'POTENTIAL' WHEN f >= 4 THEN 'AT_RISK'
            WHEN f = 3 THEN 'NEED_ATTENTION' ELSE 'HIBERNATING' END AS rfm_segment
FROM scored
