SELECT row_number() OVER (ORDER BY tpep_pickup_datetime NULLS LAST, raw_yellow) AS position, * FROM raw_yellow
