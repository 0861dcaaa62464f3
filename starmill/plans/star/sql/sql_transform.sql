-- uses: loaded_rows
SELECT vendorid, count(*) FILTER (dataset = 'bronze_yellow') AS yellow_rows,
       count(*) FILTER (dataset = 'bronze_green') AS green_rows, max(tpep_pickup_datetime) AS last_pickup
FROM loaded_rows
GROUP BY vendorid
