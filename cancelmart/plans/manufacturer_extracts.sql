-- uses: fact_rows
SELECT
    franchiser_id,
    currency,
    count(*) AS row_count,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT (order_id, item_id)) AS item_count,
    coalesce(sum(item_price), 0)::DECIMAL(38, 2) AS price_sum,
    coalesce(sum(strlen(buyer_comments)), 0)::BIGINT AS comment_bytes,
    count(*) - count(buyer_comments) AS null_comments,
    max(updated_ts) AS newest_updated_ts
FROM fact_rows
WHERE franchiser_id IS NOT NULL
GROUP BY ALL
