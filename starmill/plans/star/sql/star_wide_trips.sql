-- uses: complete_trips, dim_location, dim_payment_type
SELECT pickup_datetime, dropoff_datetime, full_date, dayname(full_date) AS dayofweek, taxi, name AS payment_name,
       passenger_count,
       pickup_location_id, pickup.borough AS pickup_borough, pickup.servicezone AS pickup_servicezone,
       dropoff_location_id, dropoff.borough AS dropoff_borough, dropoff.servicezone AS dropoff_servicezone,
       trip_distance, total_amount
FROM complete_trips
JOIN dim_payment_type USING (payment_type)
JOIN dim_location AS pickup ON pickup.locationid = pickup_location_id
JOIN dim_location AS dropoff ON dropoff.locationid = dropoff_location_id
