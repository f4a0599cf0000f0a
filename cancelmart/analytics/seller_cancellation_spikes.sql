-- uses: real_canceled_orders
WITH reasons AS (
    SELECT customer_id, updated_ts::DATE AS cancel_date, cancel_reason, count(*) AS uses
    FROM real_canceled_orders
    GROUP BY ALL
),
days AS (
    SELECT
        customer_id,
        cancel_date,
        sum(uses)::BIGINT AS order_count,
        any_value(cancel_reason ORDER BY uses DESC, cancel_reason) AS top_reason
    FROM reasons
    GROUP BY ALL
),
compared AS (
    SELECT days.*, coalesce(sum(earlier.order_count), 0)::BIGINT AS prior_count
    FROM days
    LEFT JOIN days AS earlier
        ON earlier.customer_id = days.customer_id
        AND days.cancel_date - earlier.cancel_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *, order_count * 28 / nullif(prior_count, 0) AS lift
FROM compared
WHERE order_count >= 3 AND 28 * order_count > 3 * prior_count
