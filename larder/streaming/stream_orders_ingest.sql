-- Each distinct change with the result of its validation.
SELECT change_id, changed_at, order_id, user_id, order_number, order_dow, order_hour_of_day,
       coalesce(days_since_prior_order, if(quality_status = 'CLEAN', 0, NULL))
           AS days_since_prior_order,
       quality_status
FROM (
    SELECT DISTINCT *,
           CASE WHEN order_id IS NULL OR user_id IS NULL OR order_number IS NULL THEN 'MISSING_ID'
                WHEN order_dow BETWEEN 0 AND 6 AND order_hour_of_day BETWEEN 0 AND 23 THEN 'CLEAN'
                ELSE 'OUT_OF_RANGE' END AS quality_status
    FROM order_feed
)
