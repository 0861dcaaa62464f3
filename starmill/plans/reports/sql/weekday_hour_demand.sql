-- uses: complete_trips
SELECT taxi, dayname(pickup_datetime) AS dayofweek, hour(pickup_datetime)::INT AS pickup_hour, count(*) AS trips,
       avg(passenger_count) AS avg_passengers, count(*) FILTER (timed) AS timed_trips,
       sum(trip_distance) FILTER (timed) / (sum(micros) FILTER (timed) / 3600e6) AS speed_mph
FROM (
    SELECT *, micros BETWEEN 60e6 AND 180 * 60e6 AND trip_distance > 0 AND trip_distance <= 100 AS timed
    FROM complete_trips
)
GROUP BY ALL
