-- uses: orders_seen_by_run
SELECT * EXCLUDE (run_number, feed_id, extra_id)
FROM orders_seen_by_run
WHERE run_number = 3
