-- Customers to sample for each target, first as asked and then with a tenth more.
-- uses: all_order_lines
WITH sizes AS (
    SELECT unnest([7000000, 70000, 700])::HUGEINT AS t,
           (SELECT count(*) FROM all_order_lines) AS r,
           (SELECT count(*) FROM (SELECT DISTINCT user_id FROM grocery_orders)) AS u
), tried AS (
    SELECT *, 7 * least(u, u * t // r) * r < 5 * t * u AS buffered FROM sizes WHERE r > 0 AND u > 0
), chosen AS (
    SELECT *, if(buffered, 11, 10) AS tenths, least(u, u * t * tenths // (10 * r)) AS n FROM tried
)
SELECT t::BIGINT AS target_rows, r AS line_rows, u AS total_users,
       least(1, t * tenths / (10 * r)) AS fraction, n::BIGINT AS users_to_sample,
       n * r / u AS expected_rows, buffered,
       7 * n * r BETWEEN 5 * t * u AND 10 * t * u AS within_target
FROM chosen
