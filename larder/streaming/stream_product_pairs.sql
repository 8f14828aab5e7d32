-- The frequent pairs without names.
-- uses: product_pairs
SELECT product_a_id, product_b_id, pair_count, support FROM product_pairs
