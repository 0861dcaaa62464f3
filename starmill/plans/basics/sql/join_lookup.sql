-- uses: loaded_rows, dim_passenger_count
SELECT dataset, tpep_pickup_datetime, passenger_count, passenger_count_id
FROM loaded_rows LEFT JOIN dim_passenger_count USING (passenger_count)
