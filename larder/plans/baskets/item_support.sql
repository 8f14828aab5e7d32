-- The baskets that hold each product.
-- uses: basket_items
SELECT product_id, count(*) AS product_count,
       count(*) / (SELECT count(DISTINCT order_id) FROM basket_items) AS product_support
FROM basket_items
GROUP BY product_id
