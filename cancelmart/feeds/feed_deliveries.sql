-- The distinct records of both feeds with their times.
SELECT 'order_feed' AS feed_name, feed_id AS record_id, updated_ts, loaded_at FROM order_feed
UNION
SELECT 'order_extras', extra_id, updated_ts, loaded_at FROM order_extras
