SELECT * FROM bronze_yellow WHERE date = DATE '2024-01-18'
