-- uses: feed_records
WITH records AS (
    SELECT DISTINCT feed_id, customer_id, order_number, updated_ts
    FROM feed_records
    WHERE cancels
        AND customer_id IS NOT NULL
        AND order_number IS NOT NULL
        AND loaded_at <= updated_ts + INTERVAL 7 DAYS
),
paused AS (
    SELECT *, updated_ts > lag(updated_ts) OVER in_order + INTERVAL 30 MINUTES AS after_pause
    FROM records
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY updated_ts)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER in_order AS sitting
    FROM paused
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY updated_ts)
)
SELECT
    customer_id,
    min(updated_ts) AS burst_start,
    max(updated_ts) AS burst_end,
    count(DISTINCT order_number) AS order_count,
    count(*) AS record_count
FROM numbered
GROUP BY customer_id, sitting
HAVING order_count >= 3
