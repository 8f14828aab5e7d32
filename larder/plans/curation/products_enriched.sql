-- The smallest row of each product id, with its aisle and department names.
SELECT p.product_id, p.product_name,
       regexp_replace(p.product_name, '^ +| +$', '', 'g') AS product_name_clean,
       p.aisle_id, a.aisle AS aisle_name, p.department_id, d.department AS department_name
FROM (
    SELECT * FROM products
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY product_name, aisle_id, department_id
    ) = 1
) p
LEFT JOIN aisles a ON a.aisle_id = p.aisle_id
LEFT JOIN departments d ON d.department_id = p.department_id
