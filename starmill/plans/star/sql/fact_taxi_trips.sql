-- uses: keyed_trips
SELECT * EXCLUDE (cents, units), units[1] AS fare_amount, units[2] AS extra, units[3] AS mta_tax,
       units[4] AS tip_amount, units[5] AS tolls_amount, units[6] AS congestion_surcharge,
       units[7] AS improvement_surcharge, units[8] AS airport_fee, list_sum(units)::DECIMAL(18, 0) AS total_amount
FROM keyed_trips
