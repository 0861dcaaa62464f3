SELECT * FROM raw_yellow WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01'
