-- uses: complete_trips
WITH paid AS (
    FROM complete_trips WHERE fare_amount > 0
), routes AS (
    SELECT pickup_location_id, dropoff_location_id,
           list(fare_amount ORDER BY fare_amount)[(count(*) + 3) // 4] AS q1,
           list(fare_amount ORDER BY fare_amount)[(3 * count(*) + 3) // 4] AS q3
    FROM paid GROUP BY ALL HAVING count(*) >= 10
)
SELECT taxi, pickup_datetime, pickup_location_id, dropoff_location_id, fare_amount, q1, q3
FROM paid JOIN routes USING (pickup_location_id, dropoff_location_id)
WHERE fare_amount NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
