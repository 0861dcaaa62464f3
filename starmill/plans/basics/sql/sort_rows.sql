SELECT * FROM raw_yellow ORDER BY tpep_pickup_datetime NULLS LAST
