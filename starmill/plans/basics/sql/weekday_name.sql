SELECT date, dayname(date) AS dayofweek FROM bronze_yellow
