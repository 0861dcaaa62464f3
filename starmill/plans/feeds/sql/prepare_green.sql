SELECT vendorid, lpep_pickup_datetime AS tpep_pickup_datetime, lpep_dropoff_datetime AS tpep_dropoff_datetime,
       passenger_count, trip_distance, ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, 0::DOUBLE AS airport_fee, lpep_pickup_datetime::DATE AS date, 'GREEN' AS taxi
FROM raw_green
