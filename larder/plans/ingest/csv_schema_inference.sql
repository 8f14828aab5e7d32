-- The narrowest type that fits each export column.
-- uses: csv_records
WITH cells AS (
    SELECT file_name, line_no, generate_subscripts(fields, 1)::INT AS column_position,
           unnest(fields) AS field, unnest(wholes) AS whole, unnest(decimals) AS number
    FROM csv_records
), counted AS (
    SELECT file_name, column_position, min(field) FILTER (line_no = 1) AS column_name,
           count(field) FILTER (line_no > 1) AS filled,
           count(try_cast(whole AS INT)) FILTER (line_no > 1) AS ints,
           count(whole) FILTER (line_no > 1) AS bigints,
           count(number) FILTER (line_no > 1) AS doubles
    FROM cells
    GROUP BY file_name, column_position
    HAVING bool_or(line_no = 1)
)
SELECT file_name, column_position, column_name,
       CASE filled WHEN 0 THEN 'string' WHEN ints THEN 'int' WHEN bigints THEN 'bigint'
                   WHEN doubles THEN 'double' ELSE 'string' END AS inferred_type,
       filled AS filled_values, filled - doubles AS non_numeric_values
FROM counted
