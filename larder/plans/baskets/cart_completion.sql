-- The five best suggestions for each basket.
-- uses: rules_both_directions
WITH best AS (
    SELECT i.order_id, r.*
    FROM basket_items i JOIN rules_both_directions r ON r.product_a_id = i.product_id
    WHERE NOT EXISTS (
        FROM basket_items h WHERE h.order_id = i.order_id AND h.product_id = r.product_b_id
    )
    QUALIFY row_number() OVER (
        PARTITION BY i.order_id, product_b_id ORDER BY lift DESC, product_a_id
    ) = 1
)
SELECT order_id,
       row_number() OVER (PARTITION BY order_id ORDER BY lift DESC, product_b_id)::INT AS rec_rank,
       product_b_id AS product_id, product_a_id AS because_of_id, confidence_a_to_b, lift
FROM best
QUALIFY rec_rank <= 5
