-- uses: feed_records, fee_records
SELECT DISTINCT
    feed_id, extra_id, record.order_number, record.updated_ts, retail_delivery_fee,
    shipping_insurance_amount
FROM feed_records AS record
LEFT JOIN fee_records AS fee
    ON fee.order_number = record.order_number
    AND fee.loaded_at >= record.loaded_at - INTERVAL 14 DAYS
    AND fee.loaded_at <= record.loaded_at + INTERVAL 2 DAYS
WHERE cancels
