SELECT 'bronze_yellow' AS dataset, max(tpep_pickup_datetime) AS last_pickup FROM bronze_yellow
UNION ALL
SELECT 'bronze_green', max(tpep_pickup_datetime) FROM bronze_green
