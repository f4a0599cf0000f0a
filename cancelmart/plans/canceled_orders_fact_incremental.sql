-- uses: orders_seen_by_run, fact_rows_by_run
WITH first_runs AS (
    SELECT order_number AS order_id, min(run_number) AS run_number
    FROM orders_seen_by_run
    GROUP BY ALL
)
SELECT
    updated_ts, order_status, cancel_reason, order_substatus, placed_at, order_id, channel_order_id,
    parent_order_id, subtotal_amount, shipping_amount, shipping_tax_amount, handling_amount,
    handling_tax_amount, retail_delivery_fee, payment_method_type, item_id, run_number,
    COLUMNS('_discount_amount$')
FROM fact_rows_by_run
SEMI JOIN first_runs USING (order_id, run_number)
