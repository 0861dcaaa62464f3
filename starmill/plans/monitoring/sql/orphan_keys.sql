-- uses: current_records, loaded_rows, dim_location
WITH keys AS (
    SELECT 'date' AS column_name, date::VARCHAR AS value, date IN (SELECT date FROM loaded_rows) AS known
    FROM current_records
    UNION ALL SELECT 'taxi', taxi, taxi IN (SELECT taxi FROM loaded_rows) FROM current_records
    UNION ALL SELECT 'pulocationid', pulocationid, pulocationid IN (SELECT locationid FROM dim_location)
    FROM current_records
    UNION ALL SELECT 'dolocationid', dolocationid, dolocationid IN (SELECT locationid FROM dim_location)
    FROM current_records
    UNION ALL SELECT 'payment_type', payment_type, payment_type IN (SELECT payment_type FROM loaded_rows)
    FROM current_records
    UNION ALL SELECT 'passenger_count', if(passenger_count = 0, 0, passenger_count),
                     passenger_count IN (SELECT passenger_count FROM loaded_rows)
    FROM current_records
)
SELECT checked.column_name, count(keys.column_name) AS records, records - count(value) AS null_keys,
       count(value) FILTER (known IS NOT TRUE) AS orphan_records,
       count(DISTINCT value) FILTER (known IS NOT TRUE) AS orphan_values
FROM unnest(['date', 'taxi', 'pulocationid', 'dolocationid', 'payment_type', 'passenger_count']) AS checked(column_name)
LEFT JOIN keys ON keys.column_name = checked.column_name
GROUP BY checked.column_name
