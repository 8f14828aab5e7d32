-- Distinct changes and customers per UTC hour.
-- uses: stream_orders_ingest
SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS window_start, count(*) AS changes,
       count(*) FILTER (quality_status <> 'CLEAN') AS invalid_changes,
       count(DISTINCT user_id) AS active_users
FROM stream_orders_ingest
GROUP BY window_start
