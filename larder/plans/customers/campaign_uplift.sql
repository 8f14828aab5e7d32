-- Each test group's response to its campaign, and its lead over the control group.
-- uses: rfm_scores, orders_upsert
WITH reached AS (
    SELECT campaign, user_id, test_group, sent_at FROM campaign_sends
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY campaign, user_id ORDER BY sent_at, send_id) = 1
), placed AS (
    SELECT order_id, user_id AS buyer_id,
           (SELECT min(changed_at) FROM valid_order_changes
            WHERE order_id = o.order_id) AS placed_at,
           (SELECT count(*) FROM order_feed_lines SEMI JOIN products USING (product_id)
            WHERE order_id = o.order_id) AS lines
    FROM orders_upsert o ANTI JOIN grocery_orders USING (order_id)
), responses AS (
    SELECT campaign, coalesce(rfm_segment, 'NONE') AS rfm_segment, test_group,
           count(DISTINCT user_id) AS customers, count(DISTINCT buyer_id) AS buyers,
           count(order_id) AS orders, coalesce(sum(lines), 0)::BIGINT AS items,
           buyers / customers AS conversion_rate, items / customers AS items_per_customer,
           avg(nullif(lines, 0)) AS avg_basket_size
    FROM reached LEFT JOIN rfm_scores USING (user_id)
    LEFT JOIN placed ON buyer_id = user_id AND sent_at < placed_at
    GROUP BY 1, 2, 3
)
SELECT g.*, g.conversion_rate - c.conversion_rate AS conversion_uplift,
       g.items_per_customer - c.items_per_customer AS items_uplift,
       g.avg_basket_size - c.avg_basket_size AS basket_uplift,
       conversion_uplift * sqrt(
           g.customers * c.customers * (g.customers + c.customers)
           / nullif((g.buyers + c.buyers) * (g.customers + c.customers - g.buyers - c.buyers), 0)
       ) AS z_score
FROM responses g
LEFT JOIN responses c ON c.campaign = g.campaign AND c.rfm_segment = g.rfm_segment
                     AND c.test_group = 'control' AND g.test_group <> 'control'
