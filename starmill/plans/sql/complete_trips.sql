-- uses: priced_rows
-- The complete bronze rows, with money to the cent.
SELECT dataset, taxi, date AS full_date, vendorid AS vendor_id, ratecodeid AS ratecode_id, store_and_fwd_flag,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS micros,
       pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
       payment_type, passenger_count, trip_distance, cents, units, stated_total,
       cents[1] AS fare_amount, cents[4] AS tip_amount, list_sum(cents)::DECIMAL(18, 2) AS total_amount
FROM priced_rows
WHERE complete AND dataset <> 'synced_trips'
