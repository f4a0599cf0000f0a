-- uses: placed_orders
WITH deadlines AS (
    SELECT *, placed_ts + to_hours(horizon_hours) AS deadline
    FROM (SELECT *, unnest([1, 24, 168, 720]) AS horizon_hours FROM placed_orders WHERE real_seller)
)
SELECT
    date_trunc('week', placed_ts)::DATE AS placed_week,
    horizon_hours,
    count(*) FILTER (deadline <= TIMESTAMP '2024-07-01') AS eligible_count,
    count(*) FILTER (deadline BETWEEN canceled_ts AND TIMESTAMP '2024-07-01') AS canceled_count,
    canceled_count / nullif(eligible_count, 0) AS cancel_rate
FROM deadlines
GROUP BY placed_week, horizon_hours
