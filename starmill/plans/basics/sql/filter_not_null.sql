SELECT * FROM bronze_yellow WHERE passenger_count IS NOT NULL
