-- uses: feed_records
SELECT
    date_trunc('hour', updated_ts) AS window_start,
    order_currency,
    count(DISTINCT feed_id) FILTER (NOT late) AS record_count,
    count(DISTINCT order_number) FILTER (NOT late) AS order_count,
    count(DISTINCT feed_id) FILTER (late) AS late_count
FROM (SELECT *, loaded_at > updated_ts + INTERVAL 48 HOURS AS late FROM feed_records WHERE cancels)
GROUP BY ALL
