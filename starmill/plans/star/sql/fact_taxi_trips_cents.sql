-- uses: keyed_trips
SELECT * EXCLUDE (cents, units), cents[1] AS fare_amount, cents[2] AS extra, cents[3] AS mta_tax,
       cents[4] AS tip_amount, cents[5] AS tolls_amount, cents[6] AS congestion_surcharge,
       cents[7] AS improvement_surcharge, cents[8] AS airport_fee, list_sum(cents)::DECIMAL(18, 2) AS total_amount
FROM keyed_trips
