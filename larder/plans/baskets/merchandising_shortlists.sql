-- Five lists of rules, each with its own measure and bounds.
-- uses: association_rules
WITH candidates AS (
    SELECT 'top_lift' AS list_name, 20 AS places, lift AS merit, * FROM association_rules
    UNION ALL SELECT 'top_confidence', 20, confidence_a_to_b, * FROM association_rules
    UNION ALL SELECT 'placement', 10, support, * FROM association_rules
    UNION ALL
    SELECT 'bundles', 10, confidence_a_to_b, * FROM association_rules
    WHERE confidence_a_to_b >= 0.3 AND lift >= 2
    UNION ALL
    SELECT 'cross_sell', 5, lift, * FROM association_rules
    WHERE confidence_a_to_b BETWEEN 0.25 AND 0.4 AND lift >= 2
)
SELECT list_name,
       row_number() OVER (
           PARTITION BY list_name ORDER BY merit DESC, product_a_id, product_b_id
       )::INT AS list_rank,
       product_a_id, product_a, product_b_id, product_b, support, confidence_a_to_b, lift
FROM candidates
QUALIFY list_rank <= places
