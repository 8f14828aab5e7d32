-- Bytes and records of each export, and their totals.
SELECT if(grouping(source_file) = 1, 'TOTAL', source_file) AS source_file,
       coalesce(sum(strlen(line) + 1), 0)::BIGINT AS size_bytes, size_bytes / 1048576 AS size_mb,
       count(*) FILTER (line_no > 1 AND NOT regexp_full_match(line, '[ \t]*')) AS records
FROM raw_csv_lines
GROUP BY ROLLUP (source_file)
