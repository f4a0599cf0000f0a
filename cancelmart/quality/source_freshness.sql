WITH loads (source_table, row_count, newest_loaded_at, warn_after_hours, error_after_hours) AS (
    SELECT 'order_feed', count(*), max(loaded_at), 2, 4 FROM order_feed
    UNION ALL SELECT 'order_extras', count(*), max(loaded_at), 2, 4 FROM order_extras
    UNION ALL SELECT 'order_checkouts', count(*), max(loaded_at), 2, 4 FROM order_checkouts
    UNION ALL SELECT 'sellers', count(*), max(loaded_at), 2, 4 FROM sellers
    UNION ALL SELECT 'dealer_accounts', count(*), max(loaded_at), 2, 4 FROM dealer_accounts
    UNION ALL SELECT 'oem_brands', count(*), max(loaded_at), 24, 48 FROM oem_brands
)
SELECT
    *,
    row_count > 0 AS not_empty,
    date_sub('second', newest_loaded_at, TIMESTAMP '2024-07-01') AS age_seconds,
    CASE
        WHEN row_count = 0 OR age_seconds > error_after_hours * 3600 THEN 'error'
        WHEN age_seconds > warn_after_hours * 3600 THEN 'warn'
        ELSE 'pass'
    END AS status
FROM loads
