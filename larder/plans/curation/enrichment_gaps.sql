-- Missing names in the two enriched tables.
-- uses: order_products_enriched
WITH named AS (
    SELECT 'products_enriched' AS table_name, product_id,
           [product_name, aisle_name, department_name] AS names
    FROM products_enriched
    UNION ALL
    SELECT 'order_products_enriched', product_id, [product_name, aisle_name, department_name]
    FROM order_products_enriched
), checked AS (
    SELECT table_name, unnest(['product_name', 'aisle_name', 'department_name']) AS column_name,
           unnest([1, 2, 3]) AS place
    FROM (VALUES ('products_enriched'), ('order_products_enriched')) t (table_name)
)
SELECT table_name, column_name, count(names) AS row_count,
       count(names) FILTER (names[place] IS NULL) AS null_rows,
       count(DISTINCT product_id) FILTER (names[place] IS NULL) AS affected_products
FROM checked LEFT JOIN named USING (table_name)
GROUP BY table_name, column_name
