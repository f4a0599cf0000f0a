-- uses: feed_records, canceled_orders
WITH earliest AS (
    SELECT
        *,
        partition_0
            || if(length(partition_1) = 1, '0', '') || partition_1
            || if(length(partition_2) = 1, '0', '') || partition_2 AS padded
    FROM feed_records
    WHERE cancels
    QUALIFY row_number() OVER (
        PARTITION BY order_number
        ORDER BY
            if(regexp_full_match(padded, '[0-9]{1,18}'), padded, NULL)::BIGINT NULLS LAST,
            updated_ts,
            feed_id
    ) = 1
)
SELECT
    order_number,
    kept.feed_id AS kept_feed_id,
    kept.updated_ts AS kept_updated_ts,
    earliest.feed_id AS earliest_feed_id,
    earliest.updated_ts AS earliest_updated_ts
FROM canceled_orders AS kept
JOIN earliest USING (order_number)
WHERE kept.feed_id <> earliest.feed_id
