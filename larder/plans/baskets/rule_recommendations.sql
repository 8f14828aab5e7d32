-- The five best rules for each search term.
-- uses: association_rules
SELECT term,
       row_number() OVER (PARTITION BY term ORDER BY lift DESC, product_a_id, product_b_id)::INT
           AS rec_rank,
       product_a_id, product_b_id, product_b, confidence_a_to_b, lift
FROM (VALUES ('Banana'), ('Organic Strawberries'), ('Organic Baby Spinach')) searches (term)
JOIN association_rules ON contains(product_a, term)
QUALIFY rec_rank <= 5
