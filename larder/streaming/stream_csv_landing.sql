-- The typed records of all line exports.
-- uses: csv_records
SELECT wholes[1] AS order_id, wholes[2] AS product_id,
       try_cast(wholes[3] AS INT) AS add_to_cart_order, try_cast(wholes[4] AS INT) AS reordered,
       source_file
FROM csv_records
WHERE file_name IN ('order_products__prior.csv', 'order_products__train.csv') AND line_no > 1
