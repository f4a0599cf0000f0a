-- uses: real_canceled_lines
WITH nodes AS (
    SELECT
        (3 - bit_count(grouping(region, area, market)))::INTEGER AS depth,
        order_currency, oem_account_id, region, area, market,
        count(DISTINCT order_number) AS order_count,
        list(DISTINCT line) AS lines
    FROM real_canceled_lines AS line
    JOIN dealer_accounts AS dealer ON dealer.cid = line.customer_id
    JOIN oem_brands AS owned ON owned.account_id = oem_account_id AND owned.brand = line.brand
    GROUP BY order_currency, oem_account_id, ROLLUP (region, area, market)
)
SELECT
    * EXCLUDE (lines),
    len(lines) AS line_count,
    coalesce(list_sum([line.price * line.quantity FOR line IN lines]), 0) AS line_value
FROM nodes
