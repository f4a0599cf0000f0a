-- uses: canceled_orders
WITH revived AS (
    SELECT
        order_number,
        canceled.updated_ts AS canceled_ts,
        canceled.total_amount,
        later.updated_ts AS revived_ts,
        later.order_status AS revived_status
    FROM canceled_orders AS canceled
    JOIN order_feed AS later USING (order_number)
    WHERE later.updated_ts > canceled.updated_ts
        AND later.order_status IN ('Placed', 'Processing', 'On Hold', 'Shipped', 'Completed')
    QUALIFY row_number() OVER (
        PARTITION BY order_number
        ORDER BY later.updated_ts, later.feed_id
    ) = 1
)
SELECT
    *,
    EXISTS (
        FROM order_feed AS again
        WHERE again.order_number = revived.order_number
            AND again.order_status = 'Canceled'
            AND again.updated_ts > revived.revived_ts
    ) AS canceled_again
FROM revived
