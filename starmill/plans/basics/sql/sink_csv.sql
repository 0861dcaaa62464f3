SELECT * FROM raw_green
