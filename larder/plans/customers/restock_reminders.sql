-- Regular purchases that are due again.
-- uses: order_products_enriched
WITH dated AS (
    SELECT user_id, order_id,
           sum(greatest(days_since_prior_order, 0)::VARCHAR::DECIMAL(31, 15))
               OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS day_no
    FROM orders_cleaned
), pairs AS (
    SELECT user_id, product_id, count(*) AS purchases,
           max(day_no) - min(day_no) AS span, max(today) - max(day_no) AS waited
    FROM (SELECT DISTINCT order_id, product_id FROM order_products_enriched)
    JOIN (SELECT *, max(day_no) OVER (PARTITION BY user_id) AS today FROM dated) USING (order_id)
    GROUP BY user_id, product_id
    HAVING count(*) >= 3
)
SELECT user_id, product_id, purchases, span / (purchases - 1) AS usual_interval_days,
       waited::DOUBLE AS days_since_bought
FROM pairs WHERE span > 0 AND waited * (purchases - 1) >= span
