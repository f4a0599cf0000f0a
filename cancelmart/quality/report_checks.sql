-- The report has the fact table's rows, so its checks find the same under other column names.
-- uses: fact_rows, published_fact_checks
WITH report_names (column_name, report_name) AS (
    VALUES
        ('order_id', 'identifier'),
        ('order_type', 'type'),
        ('order_status', 'status'),
        ('placed_at', 'placed_time_stamp'),
        ('updated_ts', 'updated_time_stamp'),
        ('seller_id', 'seller_identifier'),
        ('payment_method_type', 'initial_successful_payment_method'),
        ('franchiser_channel_tier', 'channel_tier'),
        ('channel_id', 'sales_channel_identifier'),
        ('channel_label', 'sales_channel_label'),
        ('channel_type', 'sales_channel_type'),
        ('item_id', 'item_identifier'),
        ('item_price', 'item_amount'),
        ('item_sales_tax_amount', 'item_sales_tax'),
        ('manufacturer_item_discount_amount', 'item_manufacturer_item_discount_amount'),
        ('retailer_item_discount_amount', 'item_retailer_item_discount_amount')
)
SELECT
    check_name,
    if(column_name = '*', '*', 'sales_order_' || coalesce(report_name, column_name)) AS column_name,
    severity,
    failures,
    status
FROM published_fact_checks
LEFT JOIN report_names USING (column_name)
UNION ALL
SELECT
    'not_null',
    'sales_order_sales_channel_owner_identifier',
    'warn',
    count(*),
    if(count(*) = 0, 'pass', 'warn')
FROM fact_rows
WHERE channel_owner_id IS NULL
