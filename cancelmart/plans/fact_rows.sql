-- The 64 columns of the fact table.
-- uses: fact_rows_by_run
SELECT * EXCLUDE (run_number, brand_owner_id)
FROM fact_rows_by_run
WHERE run_number = 3
