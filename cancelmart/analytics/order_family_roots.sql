WITH RECURSIVE members AS (
    SELECT
        order_number,
        parent_order_number AS parent,
        bool_or(order_status = 'Canceled') OVER (PARTITION BY order_number) AS canceled
    FROM order_feed
    WHERE order_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY feed_id) = 1
),
origins AS (
    SELECT coalesce(parent, order_number) AS order_number FROM members
    EXCEPT
    SELECT order_number FROM members WHERE parent IS NOT NULL
),
descent AS (
    SELECT order_number, order_number AS root_order_number, 0 AS depth FROM origins
    UNION ALL
    SELECT child.order_number, root_order_number, depth + 1
    FROM descent
    JOIN members AS child ON child.parent = descent.order_number
)
SELECT
    order_number,
    root_order_number,
    depth,
    if(depth IS NULL, NULL, count(*) OVER kin) AS family_size,
    if(depth IS NULL, NULL, count(*) FILTER (canceled) OVER kin) AS family_canceled,
    depth IS NULL AS reaches_loop
FROM members
LEFT JOIN descent USING (order_number)
WINDOW kin AS (PARTITION BY root_order_number)
