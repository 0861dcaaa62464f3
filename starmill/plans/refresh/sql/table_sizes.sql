-- The row count of each trip table.
SELECT 'raw_yellow' AS dataset, count(*) AS row_count FROM raw_yellow
UNION ALL SELECT 'raw_green', count(*) FROM raw_green
UNION ALL SELECT 'bronze_yellow', count(*) FROM bronze_yellow
UNION ALL SELECT 'bronze_green', count(*) FROM bronze_green
UNION ALL SELECT 'synced_trips', count(*) FROM synced_trips
