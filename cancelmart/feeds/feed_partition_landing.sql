WITH landed AS (
    SELECT feed_id, order_number, nullif(COLUMNS('^partition_'), '') FROM order_feed
),
partitions AS (
    SELECT
        partition_0, partition_1, partition_2,
        partition_0 || partition_1 || partition_2 AS digits,
        count(*) AS row_count,
        count(DISTINCT feed_id) AS record_count,
        count(DISTINCT order_number) AS order_count
    FROM landed
    GROUP BY ALL
)
SELECT
    * EXCLUDE (digits),
    CASE WHEN regexp_full_match(digits, '[0-9]{1,18}') THEN digits::BIGINT END AS partition_ordinal,
    partition_ordinal IS NOT NULL
        AND [length(partition_0), length(partition_1), length(partition_2)] = [4, 2, 2]
        AS well_formed
FROM partitions
