-- Orders with two or more lines.
-- uses: order_baskets
SELECT count(*) AS baskets, count(*) FILTER (basket_size >= 2) AS multi_item_baskets,
       100 * avg((basket_size >= 2)::INT) AS multi_item_pct,
       100 * avg((basket_size < 2)::INT) AS single_item_pct
FROM order_baskets
