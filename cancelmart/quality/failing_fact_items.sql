-- uses: fact_rows, published_fact_checks
WITH cells AS (
    FROM (SELECT [order_id, item_id] AS item, COLUMNS(*)::VARCHAR FROM fact_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (item))))
)
SELECT
    item[1] AS order_id, item[2] AS item_id, check_name, column_name, severity, count(*) AS failures
FROM cells
JOIN published_fact_checks USING (column_name)
WHERE CASE check_name
    WHEN 'not_null' THEN cell IS NULL
    WHEN 'amount_non_negative' THEN try_cast(cell AS DECIMAL(19, 2)) < 0
    WHEN 'quantity_positive' THEN try_cast(cell AS INTEGER) <= 0
    ELSE NOT list_contains(
        MAP {
            'order_status': ['Canceled'],
            'order_type': ['Wholesale', 'Retail'],
            'franchiser_channel_tier': ['Tier 1', 'Tier 3', 'Other'],
            'payment_method_type': ['Card', 'Offline Payments', 'Wallet'],
            'channel_type': [
                'Amazon', 'eBay', 'PluginStore', 'VirtualPartsCounter', 'Walmart', 'Webstore',
                'Wholesale'
            ]
        }[column_name],
        cell
    )
END
GROUP BY ALL
