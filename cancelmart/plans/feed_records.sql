-- The rows of the order feed, with what the loading rules derive from each.
SELECT
    *,
    CASE
        WHEN regexp_full_match(partition_0 || partition_1 || partition_2, '[0-9]{1,18}')
        THEN concat(partition_0, partition_1, partition_2)::BIGINT
    END AS partition_ordinal,
    placed_ts IS NOT NULL
        AND [coalesce(order_initial_source, 'ERP'), coalesce(order_final_source, 'ERP')]
            <> ['ERP', 'ERP'] AS on_platform,
    coalesce(on_platform AND order_status = 'Canceled' AND updated_ts IS NOT NULL, false) AS cancels
FROM order_feed
