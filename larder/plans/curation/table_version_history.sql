-- Every version of the order table in full, each compared with the one before.
-- uses: orders_cleaned, valid_order_changes
WITH versions AS (
    SELECT 0 AS version, NULL::INT AS delivery_no
    UNION ALL
    SELECT row_number() OVER (ORDER BY delivery_no)::INT, delivery_no
    FROM (SELECT DISTINCT delivery_no FROM order_feed)
), states AS (
    SELECT v.version, r.order_id, r.change_id
    FROM versions v
    JOIN (FROM orders_cleaned UNION ALL BY NAME FROM valid_order_changes) r
      ON r.delivery_no IS NULL OR r.delivery_no <= v.delivery_no
    QUALIFY row_number() OVER (
        PARTITION BY v.version, r.order_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
    ) = 1
)
SELECT v.version, v.delivery_no, if(v.version = 0, 'WRITE', 'MERGE') AS operation,
       count(s.order_id) AS row_count, count(s.order_id) - count(p.order_id) AS inserted_rows,
       count(p.order_id) FILTER (s.change_id IS DISTINCT FROM p.change_id) AS updated_rows
FROM versions v
LEFT JOIN states s ON s.version = v.version
LEFT JOIN states p ON p.version = s.version - 1 AND p.order_id = s.order_id
GROUP BY v.version, v.delivery_no
