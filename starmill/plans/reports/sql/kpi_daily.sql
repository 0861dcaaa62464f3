-- uses: complete_trips
SELECT full_date, taxi, count(*) AS trips, sum(total_amount)::DECIMAL(28, 2) AS revenue,
       sum(cents[1])::DECIMAL(28, 2) AS fare_amount, sum(cents[6])::DECIMAL(28, 2) AS congestion_surcharge,
       sum(cents[7])::DECIMAL(28, 2) AS improvement_surcharge, sum(trip_distance) AS trip_distance,
       avg(cents[1]) AS avg_fare
FROM complete_trips
GROUP BY ALL
