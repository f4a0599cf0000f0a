-- uses: feed_records
SELECT
    loaded_at::DATE AS load_date,
    count(*) AS row_count,
    count(*) - count(DISTINCT feed_id) AS repeated_rows,
    count(*) FILTER (order_number IS NULL OR customer_id IS NULL) AS null_key_rows,
    count(*) FILTER (placed_ts IS NULL OR updated_ts IS NULL) AS null_time_rows,
    count(*) FILTER (len([amount FOR amount IN amounts IF amount >= 0]) < 8) AS bad_amount_rows,
    count(*) FILTER (partition_ordinal IS NULL) AS bad_partition_rows,
    CASE
        WHEN null_key_rows + bad_amount_rows > 0 THEN 'error'
        WHEN repeated_rows + null_time_rows + bad_partition_rows > 0 THEN 'warn'
        ELSE 'pass'
    END AS status
FROM (SELECT *, list_value(*COLUMNS('_amount$')) AS amounts FROM feed_records)
GROUP BY load_date
