-- uses: loaded_rows
SELECT DISTINCT dense_rank() OVER (ORDER BY tpep_pickup_datetime) AS pickup_time_id,
       tpep_pickup_datetime AS pickup_datetime
FROM loaded_rows
WHERE tpep_pickup_datetime IS NOT NULL
