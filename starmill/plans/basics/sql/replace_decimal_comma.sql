SELECT fare_amount, translate(fare_amount, ',', '.') AS pointed FROM bronze_yellow
