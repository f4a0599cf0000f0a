-- uses: placed_orders
WITH counted AS (
    SELECT
        date_trunc('month', placed_ts)::DATE AS placed_month,
        customer_id,
        count(*) AS order_count,
        count(*) FILTER (canceled) AS canceled_count
    FROM placed_orders
    WHERE real_seller
    GROUP BY ALL
)
SELECT
    *,
    canceled_count / order_count AS cancel_rate,
    sum(canceled_count) OVER platform / sum(order_count) OVER platform AS platform_rate,
    rank() OVER (PARTITION BY placed_month ORDER BY canceled_count DESC) AS canceled_rank
FROM counted
WINDOW platform AS (PARTITION BY placed_month)
