-- uses: feed_records
SELECT
    order_number, feed_id, customer_id, placed_ts, updated_ts, cancel_reason, order_currency,
    total_amount, loaded_at
FROM feed_records
WHERE cancels AND order_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_number
    ORDER BY loaded_at, partition_ordinal NULLS LAST, updated_ts, feed_id
) = 1
