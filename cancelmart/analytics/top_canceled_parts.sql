-- uses: real_canceled_lines
WITH parts AS (
    SELECT
        brand,
        product_id_stripped,
        sum(quantity)::BIGINT AS units,
        count(DISTINCT order_number) AS order_count,
        count(DISTINCT customer_id) AS seller_count
    FROM real_canceled_lines
    WHERE brand IS NOT NULL AND product_id_stripped IS NOT NULL AND quantity > 0
    GROUP BY ALL
)
SELECT
    *,
    units / sum(units) OVER (PARTITION BY brand) AS brand_share,
    row_number() OVER (PARTITION BY brand ORDER BY units DESC, product_id_stripped)::INTEGER
        AS part_rank
FROM parts
QUALIFY part_rank <= 10
