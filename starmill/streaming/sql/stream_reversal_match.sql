SELECT DISTINCT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
       total_amount AS amount
FROM raw_yellow
SEMI JOIN (SELECT * REPLACE (-total_amount AS total_amount) FROM raw_yellow)
    USING (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, total_amount)
WHERE total_amount > 0 AND NOT isnan(total_amount)
