-- uses: placed_orders
SELECT
    car_make,
    car_model,
    car_year,
    count(DISTINCT order_number) AS order_count,
    count(DISTINCT order_number) FILTER (canceled) AS canceled_count,
    canceled_count / order_count AS cancel_rate,
    count(DISTINCT order_number) FILTER (fitment) AS fitment_count
FROM placed_orders
JOIN order_lines USING (order_number)
WHERE real_seller AND id IS NOT NULL AND car_make IS NOT NULL
GROUP BY car_make, car_model, car_year
