-- uses: feed_records, fee_records
WITH ranked AS (
    SELECT 'order_feed' AS feed_name, feed_id AS record_id, * FROM feed_records WHERE cancels
    UNION ALL BY NAME
    SELECT 'order_extras' AS feed_name, extra_id AS record_id, fee_records.*
    FROM fee_records
    JOIN order_extras USING (extra_id)
)
SELECT
    feed_name, record_id, order_number,
    partition_0 || partition_1 || partition_2 AS partition_text,
    count(*) AS copies
FROM ranked
WHERE partition_text IS NOT NULL AND partition_ordinal IS NULL
GROUP BY ALL
