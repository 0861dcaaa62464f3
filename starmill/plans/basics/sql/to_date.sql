SELECT tpep_pickup_datetime, tpep_pickup_datetime::DATE AS date FROM raw_yellow
