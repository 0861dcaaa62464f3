-- uses: loaded_rows, required_names
WITH dated AS (
    SELECT date AS full_date, * FROM loaded_rows
), filled AS (
    SELECT dataset, full_date, count(*) AS row_count, count(COLUMNS(* EXCLUDE (dataset, full_date)))
    FROM dated GROUP BY ALL
)
SELECT dataset, full_date, column_name, row_count, row_count - cells AS null_cells,
       100 * null_cells / row_count AS missing_percent, 10 * null_cells < row_count AS passed
FROM filled UNPIVOT (cells FOR column_name IN (COLUMNS(* EXCLUDE (dataset, full_date, row_count))))
JOIN required_names USING (column_name)
