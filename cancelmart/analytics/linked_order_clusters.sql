-- Orders and the values they share are the nodes. The least order number spreads along the edges.
WITH RECURSIVE records AS (SELECT * FROM order_feed WHERE order_number IS NOT NULL),
ties (one, other) AS (
    SELECT DISTINCT
        'order ' || order_number,
        unnest([
            'address ' || shipping_address_id,
            'marketplace ' || channel_order_number,
            if(
                parent_order_number IN (SELECT order_number FROM records),
                'order ' || parent_order_number,
                NULL
            )
        ])
    FROM records
),
edges AS MATERIALIZED (
    SELECT one, other FROM ties WHERE other IS NOT NULL
    UNION
    SELECT other, one FROM ties WHERE other IS NOT NULL
),
spread (node, cluster_id) USING KEY (node) AS (
    SELECT DISTINCT 'order ' || order_number, order_number FROM records
    UNION ALL
    SELECT edges.other, min(spread.cluster_id)
    FROM spread
    JOIN edges ON edges.one = spread.node
    LEFT JOIN recurring.spread AS known ON known.node = edges.other
    WHERE known.cluster_id IS NULL OR spread.cluster_id < known.cluster_id
    GROUP BY edges.other
),
members AS (
    SELECT order_number, cluster_id, bool_or(order_status = 'Canceled') AS canceled
    FROM records
    JOIN spread ON node = 'order ' || order_number
    GROUP BY ALL
)
SELECT
    order_number,
    cluster_id,
    count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    count(*) FILTER (canceled) OVER (PARTITION BY cluster_id) AS canceled_count
FROM members
QUALIFY cluster_size > 1
