-- uses: orders_seen_by_run
WITH runs (run_number, sees) AS (VALUES (1, 1), (2, 2), (3, 3), (4, 3)),
counted AS (
    SELECT
        runs.run_number,
        count(seen.order_number) AS stored_orders,
        count(seen.feed_id) - count(seen.order_number) AS null_rows
    FROM runs
    LEFT JOIN orders_seen_by_run AS seen ON seen.run_number = runs.sees
    GROUP BY ALL
)
SELECT
    run_number,
    stored_orders - lag(stored_orders, 1, 0) OVER (ORDER BY run_number) AS added_orders,
    stored_orders,
    sum(null_rows) OVER (ORDER BY run_number)::BIGINT AS stored_null_rows
FROM counted
