SELECT DISTINCT store_and_fwd_flag AS flag FROM raw_yellow
