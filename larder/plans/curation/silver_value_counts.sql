-- The ten most frequent values of three attributes.
-- uses: products_enriched, user_order_history
SELECT attribute,
       row_number() OVER (PARTITION BY attribute ORDER BY count(*) DESC, value)::INT AS value_rank,
       value, count(*) AS row_count
FROM (
    SELECT 'department_name' AS attribute, department_name AS value FROM products_enriched
    UNION ALL SELECT 'user_activity_level', user_activity_level FROM user_order_history
    UNION ALL SELECT 'ordering_preference', ordering_preference FROM user_order_history
)
GROUP BY attribute, value
QUALIFY value_rank <= 10
