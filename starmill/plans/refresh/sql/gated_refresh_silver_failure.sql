-- uses: refresh_runs, gated_refresh
SELECT later.layer, table_name, later.status, coalesce(later.row_count, earlier.row_count) AS row_count,
       later.failed_checks
FROM refresh_runs AS later JOIN gated_refresh AS earlier USING (table_name)
WHERE run = 2
