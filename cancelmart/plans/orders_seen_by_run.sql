-- The order table that a full rebuild would give at each of three runs.
-- uses: feed_records, fee_records
WITH runs (run_number, cutoff) AS (
    VALUES (1, TIMESTAMP '2024-03-01'), (2, TIMESTAMP '2024-05-01'), (3, TIMESTAMP 'infinity')
),
cancellations AS (
    SELECT *
    FROM feed_records
    JOIN runs ON loaded_at < cutoff
    WHERE cancels
    QUALIFY row_number() OVER (
        PARTITION BY run_number, order_number
        ORDER BY partition_ordinal NULLS LAST, updated_ts, feed_id
    ) = 1
),
fees AS (
    SELECT
        run_number, order_number, extra_id, retail_delivery_fee, shipping_insurance_amount
    FROM fee_records
    JOIN runs ON loaded_at < cutoff
    QUALIFY row_number() OVER (
        PARTITION BY run_number, order_number
        ORDER BY partition_ordinal NULLS LAST, updated_ts NULLS LAST, extra_id
    ) = 1
)
SELECT * EXCLUDE (
    order_initial_source, order_final_source, partition_0, partition_1, partition_2, loaded_at,
    partition_ordinal, on_platform, cancels, cutoff
)
FROM cancellations
LEFT JOIN fees USING (run_number, order_number)
