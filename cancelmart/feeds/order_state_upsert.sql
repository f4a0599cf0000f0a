SELECT
    order_number, feed_id, order_status, updated_ts, customer_id, total_amount,
    min(updated_ts) FILTER (order_status = 'Canceled') OVER (PARTITION BY order_number)
        AS first_canceled_ts
FROM order_feed
WHERE order_number IS NOT NULL AND updated_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY updated_ts DESC, feed_id DESC) = 1
