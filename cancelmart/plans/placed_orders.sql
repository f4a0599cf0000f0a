-- Each numbered platform order as it was placed, and how it ended.
-- uses: feed_records
SELECT
    order_number,
    customer_id,
    placed_ts,
    customer_id IN (SELECT id FROM sellers WHERE is_test_account = 0) AS real_seller,
    bool_or(cancels) OVER records AS canceled,
    min(updated_ts) FILTER (cancels) OVER records AS canceled_ts,
    bool_or(cancels AND lower(trim(cancel_reason, ' ')) = 'fitment issue') OVER records AS fitment
FROM feed_records
WHERE on_platform AND order_number IS NOT NULL
WINDOW records AS (PARTITION BY order_number)
QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY feed_id) = 1
