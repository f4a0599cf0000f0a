-- uses: fact_rows
WITH amounts AS (SELECT COLUMNS('_(amount|fee|insurance|price|net)$') FROM fact_rows),
null_amounts AS (SELECT count(*) - count(COLUMNS(*)) FROM amounts),
negative_amounts AS (SELECT count(nullif(COLUMNS(*) < 0, false)) FROM amounts),
null_others AS (
    SELECT count(*) - count(COLUMNS([
        'updated_ts', 'order_status', 'placed_at', 'order_id', 'order_type', 'currency',
        'franchiser_channel_tier', 'seller_id', 'seller_label', 'item_id', 'item_quantity',
        'channel_id', 'channel_label', 'channel_type', 'item_part_number'
    ]))
    FROM fact_rows
),
unaccepted AS (
    SELECT
        count(*) FILTER (order_status <> 'Canceled') AS order_status,
        count(*) FILTER (order_type NOT IN ('Wholesale', 'Retail')) AS order_type,
        count(*) FILTER (franchiser_channel_tier NOT IN ('Tier 1', 'Tier 3', 'Other'))
            AS franchiser_channel_tier,
        count(*) FILTER (payment_method_type NOT IN ('Card', 'Offline Payments', 'Wallet'))
            AS payment_method_type,
        count(*) FILTER (channel_type NOT IN (
            'Amazon', 'eBay', 'PluginStore', 'VirtualPartsCounter', 'Walmart', 'Webstore',
            'Wholesale'
        )) AS channel_type
    FROM fact_rows
),
results (check_name, column_name, failures) AS (
    SELECT 'not_empty', '*', (count(*) = 0)::BIGINT FROM fact_rows
    UNION ALL
    SELECT 'quantity_positive', 'item_quantity', count(*) FILTER (item_quantity <= 0) FROM fact_rows
    UNION ALL
    SELECT 'not_null', * FROM (UNPIVOT null_amounts ON COLUMNS(*))
    UNION ALL
    SELECT 'not_null', * FROM (UNPIVOT null_others ON COLUMNS(*))
    UNION ALL
    SELECT 'amount_non_negative', * FROM (UNPIVOT negative_amounts ON COLUMNS(*))
    UNION ALL
    SELECT 'accepted_values', * FROM (UNPIVOT unaccepted ON COLUMNS(*))
)
SELECT
    *,
    if(column_name LIKE 'channel%' OR column_name = 'item_part_number', 'warn', 'error')
        AS severity,
    if(failures = 0, 'pass', severity) AS status
FROM results
