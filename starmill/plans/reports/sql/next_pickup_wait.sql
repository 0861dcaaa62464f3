-- uses: complete_trips
WITH waits AS (
    SELECT ended.taxi, ended.dropoff_location_id,
           (epoch_us(begun.pickup_datetime) - epoch_us(ended.dropoff_datetime)) / 1e6 AS wait_seconds
    FROM complete_trips AS ended
    ASOF LEFT JOIN complete_trips AS begun
        ON begun.taxi = ended.taxi AND begun.pickup_location_id = ended.dropoff_location_id
        AND ended.dropoff_datetime < begun.pickup_datetime
)
SELECT taxi, dropoff_location_id, count(*) AS dropoffs, count(*) FILTER (wait_seconds <= 3600) AS matched,
       avg(wait_seconds) FILTER (wait_seconds <= 3600) AS avg_wait_seconds
FROM waits
GROUP BY ALL
