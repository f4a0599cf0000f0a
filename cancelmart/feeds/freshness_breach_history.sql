-- uses: feed_deliveries
WITH loads AS (
    SELECT feed_name, loaded_at, count(*) AS records
    FROM feed_deliveries
    WHERE loaded_at < TIMESTAMP '2024-07-01'
    GROUP BY ALL
),
gaps AS (
    SELECT
        feed_name,
        loaded_at AS gap_start,
        lead(loaded_at, 1, TIMESTAMP '2024-07-01') OVER in_order AS gap_end,
        lead(records, 1, 0) OVER in_order AS rows_after
    FROM loads
    WINDOW in_order AS (PARTITION BY feed_name ORDER BY loaded_at)
)
SELECT
    *,
    date_sub('second', gap_start, gap_end) AS gap_seconds,
    if(gap_seconds > 14400, 'error', 'warn') AS status
FROM gaps
WHERE gap_seconds > 7200
