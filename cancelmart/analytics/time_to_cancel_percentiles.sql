-- uses: real_canceled_orders
WITH per_seller AS (
    SELECT
        customer_id,
        count(*) FILTER (updated_ts >= placed_ts) AS order_count,
        count(*) FILTER (updated_ts < placed_ts) AS backdated_count,
        list_sort(list(date_sub('second', placed_ts, updated_ts)) FILTER (updated_ts >= placed_ts))
            AS waits
    FROM real_canceled_orders
    GROUP BY ALL
)
SELECT
    * EXCLUDE (waits),
    waits[(order_count * 50 + 99) // 100] AS p50_seconds,
    waits[(order_count * 90 + 99) // 100] AS p90_seconds,
    waits[(order_count * 99 + 99) // 100] AS p99_seconds,
    list_avg(waits) AS mean_seconds
FROM per_seller
