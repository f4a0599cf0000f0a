-- uses: real_canceled_orders
WITH days AS (
    SELECT
        order_currency,
        updated_ts::DATE AS cancel_date,
        count(*) AS order_count,
        coalesce(sum(total_amount), 0) AS canceled_amount
    FROM real_canceled_orders
    GROUP BY ALL
)
SELECT
    *,
    (sum(order_count) OVER last_week)::BIGINT AS orders_7d,
    sum(canceled_amount) OVER last_week AS amount_7d,
    sum(canceled_amount) OVER this_month AS amount_month_to_date
FROM days
WINDOW
    last_week AS (PARTITION BY order_currency ORDER BY cancel_date RANGE INTERVAL 6 DAYS PRECEDING),
    this_month AS (PARTITION BY order_currency, last_day(cancel_date) ORDER BY cancel_date)
