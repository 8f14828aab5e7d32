-- Each non-blank CSV line with its fields, and what each is as a whole or a decimal number.
WITH split AS (
    SELECT *, split_part(source_file, '/', -1) AS file_name,
           [nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM raw_csv_lines
    WHERE NOT regexp_full_match(line, '[ \t]*')
)
SELECT *,
       [if(regexp_full_match(f, '[+-]?[0-9]+'), try_cast(f AS BIGINT), NULL)
        FOR f IN fields] AS wholes,
       [if(regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND isfinite(try_cast(f AS DOUBLE)), try_cast(f AS DOUBLE), NULL)
        FOR f IN fields] AS decimals
FROM split
