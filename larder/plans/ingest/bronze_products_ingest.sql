-- The typed records of all catalogue exports.
-- uses: csv_records
SELECT wholes[1] AS product_id, fields[2] AS product_name, wholes[3] AS aisle_id,
       wholes[4] AS department_id, source_file
FROM csv_records
WHERE file_name = 'products.csv' AND line_no > 1
