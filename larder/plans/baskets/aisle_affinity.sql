-- Aisles that share at least one order in a thousand.
-- uses: order_products_enriched
WITH visits AS (
    SELECT order_id, aisle_id, aisle_name, count(*) OVER (PARTITION BY aisle_id) AS visitors,
           (SELECT count(DISTINCT order_id) FROM order_products_enriched) AS n
    FROM (SELECT DISTINCT order_id, aisle_id, aisle_name FROM order_products_enriched)
)
SELECT a.aisle_id AS aisle_a_id, a.aisle_name AS aisle_a,
       b.aisle_id AS aisle_b_id, b.aisle_name AS aisle_b,
       count(*) AS pair_count, count(*) / a.n AS support,
       count(*) / a.visitors AS confidence_a_to_b, count(*) / b.visitors AS confidence_b_to_a,
       count(*) * a.n / (a.visitors * b.visitors) AS lift
FROM visits a JOIN visits b ON a.order_id = b.order_id AND a.aisle_id < b.aisle_id
GROUP BY a.aisle_id, a.aisle_name, a.visitors, b.aisle_id, b.aisle_name, b.visitors, a.n
HAVING 1000 * count(*) >= a.n
