-- Records that do not fit their file's columns: long (l), int (i), double (d) or string (s).
-- uses: csv_records
WITH layouts (file_name, names, types) AS (
    VALUES ('aisles.csv', ['aisle_id', 'aisle'], 'ls'),
           ('departments.csv', ['department_id', 'department'], 'ls'),
           ('products.csv', ['product_id', 'product_name', 'aisle_id', 'department_id'], 'lsll'),
           ('orders.csv', ['order_id', 'user_id', 'order_number', 'order_dow', 'order_hour_of_day',
                           'days_since_prior_order', 'eval_set'], 'lliiids'),
           ('order_products__prior.csv',
            ['order_id', 'product_id', 'add_to_cart_order', 'reordered'], 'llii'),
           ('order_products__train.csv',
            ['order_id', 'product_id', 'add_to_cart_order', 'reordered'], 'llii')
), checked AS (
    SELECT source_file, line_no, line, len(fields) - len(names) AS surplus,
           [names[i] FOR i IN generate_series(1, len(names))
            IF fields[i] IS NOT NULL AND CASE types[i]
                WHEN 'l' THEN wholes[i] IS NULL
                WHEN 'i' THEN try_cast(wholes[i] AS INT) IS NULL
                WHEN 'd' THEN decimals[i] IS NULL END] AS bad
    FROM csv_records JOIN layouts USING (file_name)
    WHERE line_no > 1
)
SELECT source_file, line_no, line,
       CASE WHEN surplus < 0 THEN 'TOO_FEW_FIELDS' WHEN surplus > 0 THEN 'TOO_MANY_FIELDS'
            ELSE 'BAD_VALUE' END AS reason,
       if(surplus = 0, bad[1], NULL) AS bad_column
FROM checked
WHERE surplus <> 0 OR len(bad) > 0
