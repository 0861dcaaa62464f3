-- uses: loaded_rows
SELECT vendorid, lag(tpep_pickup_datetime) OVER (PARTITION BY vendorid ORDER BY tpep_pickup_datetime) AS silent_from,
       tpep_pickup_datetime AS silent_until, (epoch_us(silent_until) - epoch_us(silent_from)) / 3600e6 AS hours
FROM loaded_rows
WHERE vendorid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
QUALIFY hours > 6
