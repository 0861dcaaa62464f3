-- uses: sheet_headers, load_bronze_sheets
SELECT *, data_lines - loaded_lines AS rejected_lines
FROM (
    SELECT sheet_id, CASE WHEN len(absent) = 0 THEN 'loaded' ELSE 'rejected' END AS status,
           coalesce(array_to_string(absent, ','), '') AS missing_columns, len(surplus)::INT AS unknown_columns,
           (SELECT count(*) FROM sheet_lines AS line WHERE line.sheet_id = sheet.sheet_id AND line_no <> 1)
               AS data_lines,
           (SELECT count(*) FROM load_bronze_sheets AS line WHERE line.sheet_id = sheet.sheet_id) AS loaded_lines
    FROM sheet_headers AS sheet
)
