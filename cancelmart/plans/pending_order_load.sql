-- uses: orders_seen_by_run
SELECT * EXCLUDE (run_number, feed_id, extra_id)
FROM orders_seen_by_run
ANTI JOIN (SELECT order_number FROM orders_seen_by_run WHERE run_number = 2) USING (order_number)
WHERE run_number = 3
