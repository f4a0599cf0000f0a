-- uses: canceled_orders
WITH RECURSIVE links AS (
    SELECT DISTINCT account_id, parentid
    FROM sellers
    WHERE account_id IS NOT NULL AND parentid IS NOT NULL
),
walks AS (
    SELECT id, account_id, [account_id] AS visited FROM sellers WHERE account_id IS NOT NULL
    UNION
    SELECT id, parentid, list_append(visited, parentid)
    FROM walks
    JOIN links USING (account_id)
    WHERE NOT list_contains(visited, parentid)
),
covered AS (SELECT id, account_id, min(len(visited)) - 1 AS steps FROM walks GROUP BY ALL)
SELECT
    account_id,
    count(DISTINCT id) AS seller_count,
    count(order_number) AS canceled_count,
    max(steps)::INTEGER AS depth,
    account_id NOT IN (SELECT account_id FROM links) AS is_top
FROM covered
LEFT JOIN canceled_orders ON customer_id = id
GROUP BY account_id
