SELECT pulocationid, time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) - to_minutes(earlier) AS window_start,
       count(*) AS trips, coalesce(sum(passenger_count), 0) AS passengers
FROM raw_yellow, unnest([0, 15, 30, 45]) AS starts(earlier)
WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
GROUP BY ALL
