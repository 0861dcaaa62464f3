SELECT * FROM bronze_yellow WHERE pulocationid >= 101 AND pulocationid <= 200
