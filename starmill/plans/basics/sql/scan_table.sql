SELECT * FROM bronze_green
