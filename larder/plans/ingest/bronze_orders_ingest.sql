-- The typed records of all order exports.
-- uses: csv_records
SELECT wholes[1] AS order_id, wholes[2] AS user_id, try_cast(wholes[3] AS INT) AS order_number,
       try_cast(wholes[4] AS INT) AS order_dow, try_cast(wholes[5] AS INT) AS order_hour_of_day,
       decimals[6] AS days_since_prior_order, fields[7] AS eval_set, source_file
FROM csv_records
WHERE file_name = 'orders.csv' AND line_no > 1
