-- The distinct records of the extended feed that count.
SELECT DISTINCT
    *,
    CASE
        WHEN regexp_full_match(partition_0 || partition_1 || partition_2, '[0-9]{1,18}')
        THEN concat(partition_0, partition_1, partition_2)::BIGINT
    END AS partition_ordinal
FROM order_extras
WHERE placed_ts IS NOT NULL
    AND [coalesce(order_initial_source, 'ERP'), coalesce(order_final_source, 'ERP')]
        <> ['ERP', 'ERP']
