-- Orders per basket size.
-- uses: order_baskets
SELECT basket_size, count(*) AS order_count, 100 * count(*) / sum(count(*)) OVER () AS order_pct,
       100 * sum(count(*)) OVER (ORDER BY basket_size DESC) / sum(count(*)) OVER () AS at_least_pct
FROM order_baskets
GROUP BY basket_size
