-- uses: required_names
WITH filled AS (
    SELECT feed, synced_at, count(*) AS row_count, count(COLUMNS(* EXCLUDE (feed, synced_at)))
    FROM synced_trips WHERE NOT synced_trips.is_deleted GROUP BY ALL
)
SELECT feed, synced_at, column_name, row_count, row_count - cells AS null_cells,
       100 * null_cells / row_count AS missing_percent, 10 * null_cells >= row_count AS alert
FROM filled UNPIVOT (cells FOR column_name IN (COLUMNS(* EXCLUDE (feed, synced_at, row_count))))
JOIN required_names USING (column_name)
