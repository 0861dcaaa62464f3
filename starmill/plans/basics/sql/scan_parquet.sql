SELECT * FROM raw_yellow
