-- uses: orders_seen_by_run
SELECT * EXCLUDE (feed_id, extra_id)
FROM orders_seen_by_run
QUALIFY order_number IS NULL OR run_number = min(run_number) OVER (PARTITION BY order_number)
