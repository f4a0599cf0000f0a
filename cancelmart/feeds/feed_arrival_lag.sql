-- uses: feed_deliveries
WITH days AS (
    SELECT
        feed_name,
        updated_ts::DATE AS update_date,
        count(*) AS record_count,
        count(*) FILTER (date_sub('second', updated_ts, loaded_at) > 86400) AS late_count,
        list_sort(list(date_sub('second', updated_ts, loaded_at))) AS lags
    FROM feed_deliveries
    WHERE updated_ts IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (lags),
    lags[(record_count * 50 + 99) // 100] AS median_lag,
    lags[(record_count * 95 + 99) // 100] AS p95_lag,
    lags[-1] AS max_lag
FROM days
