-- uses: complete_trips
WITH leaving AS (
    SELECT pickup_location_id AS locationid, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS trips
    FROM complete_trips GROUP BY ALL
), coming AS (
    SELECT dropoff_location_id AS locationid, date_trunc('hour', dropoff_datetime) AS hour_start, count(*) AS trips
    FROM complete_trips GROUP BY ALL
)
SELECT locationid, hour_start, coalesce(leaving.trips, 0) AS departures, coalesce(coming.trips, 0) AS arrivals,
       arrivals - departures AS net,
       (sum(net) OVER (PARTITION BY locationid, hour_start::DATE ORDER BY hour_start))::BIGINT AS net_today
FROM leaving FULL JOIN coming USING (locationid, hour_start)
