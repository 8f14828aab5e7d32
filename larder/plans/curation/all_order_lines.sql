-- Both line tables together.
SELECT *, 'prior' AS source FROM order_products_prior
UNION ALL
SELECT *, 'train' AS source FROM order_products_train
