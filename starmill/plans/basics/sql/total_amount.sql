-- uses: fact_taxi_trips_cents
SELECT fare_amount, extra, mta_tax, tip_amount, tolls_amount, congestion_surcharge, improvement_surcharge,
       airport_fee, total_amount
FROM fact_taxi_trips_cents
