SELECT *
FROM bronze_yellow
WHERE date IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date ORDER BY tpep_pickup_datetime DESC, bronze_yellow) <= 3000
