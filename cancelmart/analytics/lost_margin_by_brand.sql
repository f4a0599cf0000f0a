-- uses: real_canceled_lines
WITH costed AS (
    SELECT
        *,
        (
            SELECT min(part.cost)
            FROM storefronts AS store
            JOIN sellers AS store_owner ON store_owner.id = store.customer_id
            JOIN part_costs AS part ON part.country = store_owner.country_code
            WHERE store.hash = line.product_hash
                AND part.part_number_stripped = line.product_id_stripped
                AND part.brand = line.brand
                AND part.cost > 0
        ) AS unit_cost
    FROM real_canceled_lines AS line
    WHERE price IS NOT NULL AND quantity IS NOT NULL
)
SELECT
    order_currency,
    brand,
    count(*) AS line_count,
    count(unit_cost) AS costed_lines,
    coalesce(sum((price - unit_cost) * quantity), 0) AS lost_margin,
    coalesce(sum(price * quantity) FILTER (unit_cost IS NULL), 0) AS uncosted_value
FROM costed
GROUP BY ALL
