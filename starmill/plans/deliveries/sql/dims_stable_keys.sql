-- uses: priced_rows
WITH members AS (
    SELECT 'date' AS dimension, date AS full_date, bool_and(dataset = 'synced_trips') AS is_new
    FROM priced_rows WHERE date IS NOT NULL GROUP BY date
    UNION ALL BY NAME
    SELECT 'taxi' AS dimension, taxi, bool_and(dataset = 'synced_trips') AS is_new
    FROM priced_rows GROUP BY taxi
    UNION ALL BY NAME
    SELECT 'passenger_count' AS dimension, passenger_count, bool_and(dataset = 'synced_trips') AS is_new
    FROM priced_rows WHERE passenger_count IS NOT NULL GROUP BY passenger_count
)
SELECT dimension,
       row_number() OVER (PARTITION BY dimension ORDER BY is_new, full_date, taxi, passenger_count) AS stable_id,
       full_date, taxi, passenger_count, is_new,
       row_number() OVER (PARTITION BY dimension ORDER BY full_date, taxi, passenger_count) AS rebuilt_id
FROM members
