SELECT date, month(date)::INT AS month FROM bronze_yellow
