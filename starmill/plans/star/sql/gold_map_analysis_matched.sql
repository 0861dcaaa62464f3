-- uses: complete_trips, dim_location
SELECT full_date, taxi, trip_distance, pickup_location_id, dropoff_location_id, zonename, borough, affluencerating
FROM complete_trips JOIN dim_location ON locationid = pickup_location_id
