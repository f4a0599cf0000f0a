-- uses: canceled_orders
SELECT
    canceled.order_number,
    canceled.updated_ts AS canceled_ts,
    later.order_number AS reorder_number,
    later.placed_ts AS reorder_placed_ts,
    if(later.feed_id IS NULL, NULL, coalesce(later.customer_id = canceled.customer_id, false))
        AS same_seller
FROM canceled_orders AS canceled
LEFT JOIN order_feed AS later
    ON later.shipping_address_id = canceled.shipping_address_id
    AND later.order_number <> canceled.order_number
    AND later.placed_ts > canceled.updated_ts
    AND later.placed_ts <= canceled.updated_ts + INTERVAL 7 DAYS
QUALIFY row_number() OVER (
    PARTITION BY canceled.order_number
    ORDER BY later.placed_ts, later.feed_id
) = 1
