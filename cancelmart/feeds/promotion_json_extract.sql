-- uses: fee_records
WITH firsts AS (
    SELECT order_number, promotion_discount_data AS raw
    FROM fee_records
    WHERE order_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_number
        ORDER BY partition_ordinal NULLS LAST, updated_ts NULLS LAST, extra_id
    ) = 1
),
parsed AS (
    SELECT
        order_number,
        CASE WHEN json_valid(raw) THEN if(json_type(raw) = 'ARRAY', raw, NULL) END AS promotions
    FROM firsts
    WHERE trim(raw, ' ') <> ''
),
elements AS (
    SELECT
        order_number,
        unnest(json_extract(promotions, '$[*]')) AS promotion,
        generate_subscripts(json_extract(promotions, '$[*]'), 1) AS place
    FROM parsed
)
SELECT
    order_number,
    place::INTEGER AS promotion_number,
    promotion ->> 'code' AS code,
    promotion ->> 'funded_by' AS funded_by,
    promotion ->> 'applies_to' AS applies_to,
    (promotion ->> 'amount')::DECIMAL(19, 2) AS amount,
    true AS is_valid
FROM elements
UNION ALL BY NAME
SELECT order_number, 0 AS promotion_number, false AS is_valid
FROM parsed
WHERE promotions IS NULL
