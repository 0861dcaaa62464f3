SELECT * FROM bronze_yellow WHERE pulocationid IN (1, 50, 100)
