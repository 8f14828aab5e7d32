-- Strong rules from the lower product id to the higher.
-- uses: rules_both_directions
SELECT * FROM rules_both_directions WHERE product_a_id < product_b_id
