-- uses: fact_rows_by_run
WITH earlier AS (SELECT * EXCLUDE (run_number, brand_owner_id) FROM fact_rows_by_run
    WHERE run_number = 2),
later AS (SELECT * EXCLUDE (run_number, brand_owner_id) FROM fact_rows_by_run WHERE run_number = 3),
tagged AS (
    SELECT order_id, 'old' AS tag FROM earlier
    UNION ALL SELECT order_id, 'new' FROM later
    UNION ALL SELECT order_id, 'removed' FROM (FROM earlier EXCEPT ALL FROM later)
    UNION ALL SELECT order_id, 'added' FROM (FROM later EXCEPT ALL FROM earlier)
)
SELECT
    order_id,
    count(*) FILTER (tag = 'old') AS old_rows,
    count(*) FILTER (tag = 'new') AS new_rows,
    count(*) FILTER (tag = 'removed') AS rows_removed,
    count(*) FILTER (tag = 'added') AS rows_added,
    if(old_rows = 0, 'added', if(new_rows = 0, 'removed', 'changed')) AS change_type
FROM tagged
GROUP BY order_id
HAVING rows_removed + rows_added > 0
