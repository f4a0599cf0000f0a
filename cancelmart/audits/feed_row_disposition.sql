-- uses: feed_records
SELECT
    feed_id,
    order_number,
    copies,
    partition_ordinal,
    CASE
        WHEN order_status IS DISTINCT FROM 'Canceled' THEN 'not_canceled'
        WHEN placed_ts IS NULL OR updated_ts IS NULL THEN 'missing_time'
        WHEN NOT on_platform THEN 'erp_source'
        WHEN row_number() OVER rivals = 1 THEN 'kept'
        ELSE 'superseded'
    END AS disposition
FROM (SELECT *, count(*) AS copies FROM feed_records GROUP BY ALL)
WINDOW rivals AS (
    PARTITION BY order_number, cancels ORDER BY partition_ordinal NULLS LAST, updated_ts, feed_id
)
