SELECT date, day(date)::INT AS day FROM bronze_yellow
