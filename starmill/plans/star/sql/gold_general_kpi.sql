-- uses: complete_trips
SELECT full_date, taxi, units[1] AS fare_amount, list_sum(units)::DECIMAL(18, 0) AS total_amount, trip_distance,
       units[6] AS congestion_surcharge, units[7] AS improvement_surcharge
FROM complete_trips
