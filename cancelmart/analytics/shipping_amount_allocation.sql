-- uses: canceled_orders
WITH items AS (
    SELECT
        order_number,
        shipping_amount,
        id AS item_id,
        max(if(price > 0 AND quantity > 0, price * quantity, 0))::DECIMAL(38, 2) AS weight
    FROM canceled_orders
    JOIN order_lines USING (order_number)
    WHERE id IS NOT NULL
    GROUP BY ALL
),
in_cents AS (
    SELECT
        *,
        (abs(shipping_amount) * 100)::HUGEINT AS cents,
        if(max(weight) OVER (PARTITION BY order_number) = 0, 1, weight * 100)::HUGEINT AS parts
    FROM items
),
divided AS (
    SELECT
        *,
        cents * parts // sum(parts) OVER (PARTITION BY order_number) AS whole,
        cents * parts % sum(parts) OVER (PARTITION BY order_number) AS remainder
    FROM in_cents
),
queued AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY order_number ORDER BY remainder DESC, item_id)
            <= cents - sum(whole) OVER (PARTITION BY order_number) AS gets_extra_cent
    FROM divided
)
SELECT
    order_number,
    item_id,
    weight,
    ((sign(shipping_amount) * (whole + gets_extra_cent::INTEGER))::DECIMAL(21, 0) * 0.01)
        ::DECIMAL(19, 2) AS allocated_shipping
FROM queued
