-- uses: order_matches
WITH violations (order_number, column_name, bad_value, severity) AS (
    SELECT order_number, 'payment_method', checkout.payment_method, 'error'
    FROM order_matches
    WHERE run_number = 3 AND checkout.payment_method NOT IN ('Card', 'Offline Payments', 'Wallet')
    UNION
    SELECT order_number, 'channel_type', credited.product, 'warn'
    FROM order_matches
    WHERE run_number = 3 AND credited.product NOT IN (
        'Amazon', 'eBay', 'PluginStore', 'VirtualPartsCounter', 'Walmart', 'Webstore', 'Wholesale'
    )
)
SELECT
    column_name, bad_value, severity, count(*) AS order_count, min(order_number) AS example_order
FROM violations
GROUP BY ALL
