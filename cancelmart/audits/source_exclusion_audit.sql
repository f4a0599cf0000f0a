SELECT
    order_initial_source,
    order_final_source,
    coalesce(nullif(order_initial_source, 'ERP'), nullif(order_final_source, 'ERP')) IS NOT NULL
        AS is_loaded,
    count(DISTINCT feed_id) AS record_count,
    count(DISTINCT order_number) AS order_count
FROM order_feed
WHERE order_status = 'Canceled'
GROUP BY ALL
