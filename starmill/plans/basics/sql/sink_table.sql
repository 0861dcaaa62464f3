SELECT * FROM bronze_yellow
