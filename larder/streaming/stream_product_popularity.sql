-- The part of the product features that the stream keeps current.
-- uses: product_features
SELECT product_id, total_times_ordered, unique_users_ordered, times_reordered, product_reorder_rate
FROM product_features
