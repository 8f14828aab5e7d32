-- Each linked product with the lowest product that it can reach.
-- uses: association_rules
WITH RECURSIVE links AS (
    SELECT product_a_id AS product_id, product_b_id AS other FROM association_rules
    UNION ALL SELECT product_b_id, product_a_id FROM association_rules
), reach AS (
    SELECT product_id, product_id AS reached FROM links
    UNION
    SELECT r.product_id, l.other FROM reach r JOIN links l ON l.product_id = r.reached
)
SELECT product_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size,
       (sum(linked_products) OVER (PARTITION BY family_id) // 2)::BIGINT AS family_rules,
       linked_products
FROM (SELECT product_id, min(reached) AS family_id FROM reach GROUP BY product_id)
JOIN (SELECT product_id, count(*) AS linked_products FROM links GROUP BY product_id)
USING (product_id)
