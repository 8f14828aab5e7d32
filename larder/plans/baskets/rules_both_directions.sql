-- Strong rules either way. Lift takes a single division here, so equal fractions stay equal.
-- uses: product_pairs, item_support
WITH directed AS (
    SELECT * FROM product_pairs
    UNION ALL
    SELECT product_b_id, product_b, product_a_id, product_a, pair_count, support FROM product_pairs
), supports AS (
    SELECT *, (SELECT count(DISTINCT order_id) FROM basket_items) AS n FROM item_support
)
SELECT directed.*, a.product_count AS product_a_count, a.product_support AS product_a_support,
       pair_count / a.product_count AS confidence_a_to_b, b.product_support AS product_b_support,
       pair_count * a.n / (a.product_count * b.product_count) AS lift
FROM directed
JOIN supports a ON a.product_id = product_a_id
JOIN supports b ON b.product_id = product_b_id
WHERE 5 * pair_count >= a.product_count
  AND 2 * pair_count * a.n >= 3 * a.product_count * b.product_count
