WITH records AS (
    SELECT DISTINCT order_number, order_status, updated_ts, feed_id
    FROM order_feed
    WHERE order_number IS NOT NULL AND order_status IS NOT NULL AND updated_ts IS NOT NULL
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY order_number ORDER BY updated_ts, feed_id) AS place,
        row_number() OVER (PARTITION BY order_number, order_status ORDER BY updated_ts, feed_id)
            AS place_in_status
    FROM records
),
periods AS (
    SELECT
        order_number, order_status,
        min(place) AS first_place, min(updated_ts) AS valid_from, count(*) AS record_count
    FROM islands
    GROUP BY order_number, order_status, place - place_in_status
)
SELECT
    * EXCLUDE (first_place),
    (row_number() OVER in_order)::INTEGER AS period_number,
    lag(order_status) OVER in_order AS previous_status,
    lead(valid_from) OVER in_order AS valid_to
FROM periods
WINDOW in_order AS (PARTITION BY order_number ORDER BY first_place)
