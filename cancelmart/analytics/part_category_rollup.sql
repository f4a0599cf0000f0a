-- uses: real_canceled_lines
WITH nodes AS (
    SELECT
        (3 - bit_count(grouping(category_name, sub_category_name, component_name)))::INTEGER
            AS depth,
        order_currency, category_name, sub_category_name, component_name,
        list(DISTINCT line) AS lines
    FROM real_canceled_lines AS line
    LEFT JOIN part_categories USING (category_code)
    GROUP BY order_currency, ROLLUP (category_name, sub_category_name, component_name)
)
SELECT
    * EXCLUDE (lines),
    len(lines) AS line_count,
    coalesce(list_sum([line.quantity FOR line IN lines]), 0)::BIGINT AS units,
    coalesce(list_sum([line.price * line.quantity FOR line IN lines]), 0) AS line_value
FROM nodes
