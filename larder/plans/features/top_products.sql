-- The twenty best sellers.
-- uses: product_features
SELECT popularity_rank, product_id, product_name, total_times_ordered, unique_users_ordered,
       product_reorder_rate
FROM product_features
WHERE popularity_rank <= 20
