-- uses: stored_columns
-- How often each value, null included, occurs in each column of each trip table.
WITH texts AS (
    SELECT 'raw_yellow' AS dataset, COLUMNS(*)::VARCHAR FROM raw_yellow
    UNION ALL BY NAME SELECT 'raw_green' AS dataset, COLUMNS(*)::VARCHAR FROM raw_green
    UNION ALL BY NAME SELECT 'bronze_yellow' AS dataset, COLUMNS(*)::VARCHAR FROM bronze_yellow
    UNION ALL BY NAME SELECT 'bronze_green' AS dataset, COLUMNS(*)::VARCHAR FROM bronze_green
    UNION ALL BY NAME SELECT 'synced_trips' AS dataset, COLUMNS(*)::VARCHAR FROM synced_trips
), cells AS (
    SELECT dataset, column_name, column_type, if(column_type = 'double' AND cell = '-0.0', '0.0', cell) AS spelling
    FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE dataset)))
    JOIN stored_columns USING (dataset, column_name)
)
SELECT dataset, column_name, spelling,
       if(column_type IN ('int', 'bigint', 'double'), TRY_CAST(spelling AS DOUBLE), NULL) AS number_value,
       if(column_type = 'string', spelling, NULL) AS text_value,
       count(*) AS row_count
FROM cells
GROUP BY ALL
