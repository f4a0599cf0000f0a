-- uses: orders_seen_by_run, fact_rows_by_run
WITH runs (run_number, sees) AS (VALUES (1, 2), (2, 3)),
stored_orders AS (
    SELECT runs.run_number, seen.run_number AS seen_in, order_number, total_amount
    FROM runs
    JOIN orders_seen_by_run AS seen ON seen.run_number BETWEEN 2 AND runs.sees
    QUALIFY order_number IS NULL
        OR seen_in = min(seen_in) OVER (PARTITION BY runs.run_number, order_number)
),
stored_rows AS (
    SELECT run_number, 'base' AS stage, order_number, total_amount
    FROM stored_orders
    UNION ALL
    SELECT kept.run_number, unnest(['report', 'mart', 'live']), order_id, fact.total_amount
    FROM stored_orders AS kept
    JOIN fact_rows_by_run AS fact ON fact.run_number = seen_in AND order_id = order_number
),
stages AS (SELECT run_number, unnest(['base', 'report', 'mart', 'live']) AS stage FROM runs)
SELECT
    stages.*,
    count(stored_rows.stage) AS row_count,
    count(DISTINCT order_number) AS order_count,
    coalesce(sum(total_amount), 0) AS total_amount_sum
FROM stages
LEFT JOIN stored_rows USING (run_number, stage)
GROUP BY ALL
