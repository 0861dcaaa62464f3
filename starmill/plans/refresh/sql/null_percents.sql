-- uses: table_sizes
-- The percentage of nulls in each column of each trip table.
WITH filled AS (
    SELECT 'raw_yellow' AS dataset, count(COLUMNS(*)) FROM raw_yellow
    UNION ALL BY NAME SELECT 'raw_green' AS dataset, count(COLUMNS(*)) FROM raw_green
    UNION ALL BY NAME SELECT 'bronze_yellow' AS dataset, count(COLUMNS(*)) FROM bronze_yellow
    UNION ALL BY NAME SELECT 'bronze_green' AS dataset, count(COLUMNS(*)) FROM bronze_green
    UNION ALL BY NAME SELECT 'synced_trips' AS dataset, count(COLUMNS(*)) FROM synced_trips
)
SELECT dataset, lower(name) AS column_name, 100 * (row_count - cells) / greatest(row_count, 1) AS null_percent
FROM filled UNPIVOT (cells FOR name IN (COLUMNS(* EXCLUDE dataset))) JOIN table_sizes USING (dataset)
