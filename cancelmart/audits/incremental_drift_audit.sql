-- uses: orders_seen_by_run
WITH kept AS (
    SELECT *
    FROM orders_seen_by_run
    QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY run_number) = 1
)
SELECT
    order_number,
    kept.run_number,
    kept.feed_id AS stored_feed_id,
    rebuilt.feed_id AS rebuilt_feed_id,
    kept.extra_id AS stored_extra_id,
    rebuilt.extra_id AS rebuilt_extra_id,
    CASE
        WHEN kept.feed_id = rebuilt.feed_id THEN 'fee_row'
        WHEN kept.extra_id IS NOT DISTINCT FROM rebuilt.extra_id THEN 'order_row'
        ELSE 'both'
    END AS drift
FROM kept
JOIN orders_seen_by_run AS rebuilt USING (order_number)
WHERE rebuilt.run_number = 3
    AND (kept.feed_id <> rebuilt.feed_id OR kept.extra_id IS DISTINCT FROM rebuilt.extra_id)
