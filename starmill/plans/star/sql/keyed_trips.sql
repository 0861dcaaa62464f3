-- uses: complete_trips, dim_date, dim_taxi, dim_passenger_count
-- The fact's columns up to the money, then the charges at both scales.
SELECT vendor_id, ratecode_id, store_and_fwd_flag, date_id, taxi_id, pickup_location_id, dropoff_location_id,
       payment_type, passenger_count_id, trip_distance, pickup_datetime, dropoff_datetime, cents, units
FROM complete_trips
JOIN dim_date USING (full_date) JOIN dim_taxi USING (taxi) JOIN dim_passenger_count USING (passenger_count)
