-- The columns of the five trip tables, with Spark's names for their types.
SELECT dataset, lower(column_name) AS column_name,
       CASE column_type
           WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
           ELSE lower(column_type)
       END AS column_type
FROM (
    SELECT 'raw_yellow' AS dataset, * FROM (DESCRIBE raw_yellow)
    UNION ALL SELECT 'raw_green', * FROM (DESCRIBE raw_green)
    UNION ALL SELECT 'bronze_yellow', * FROM (DESCRIBE bronze_yellow)
    UNION ALL SELECT 'bronze_green', * FROM (DESCRIBE bronze_green)
    UNION ALL SELECT 'synced_trips', * FROM (DESCRIBE synced_trips)
)
