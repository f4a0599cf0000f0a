-- Each numbered order's first cancellation record.
-- uses: feed_records
SELECT *
FROM feed_records
WHERE cancels AND order_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_number
    ORDER BY partition_ordinal NULLS LAST, updated_ts, feed_id
) = 1
