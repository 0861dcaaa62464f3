-- uses: priced_rows
WITH rejected AS (
    SELECT * FROM priced_rows WHERE NOT complete AND dataset <> 'synced_trips'
)
SELECT * EXCLUDE (record_id, synced_at, feed, cents, units, stated_total, complete),
       concat_ws(',',
           if(airport_fee IS NULL, 'airport_fee', NULL),
           if(congestion_surcharge IS NULL, 'congestion_surcharge', NULL),
           if(date IS NULL, 'date', NULL),
           if(dolocationid IS NULL, 'dolocationid', NULL),
           if(extra IS NULL, 'extra', NULL),
           if(fare_amount IS NULL, 'fare_amount', NULL),
           if(improvement_surcharge IS NULL, 'improvement_surcharge', NULL),
           if(mta_tax IS NULL, 'mta_tax', NULL),
           if(passenger_count IS NULL, 'passenger_count', NULL),
           if(payment_type IS NULL, 'payment_type', NULL),
           if(pulocationid IS NULL, 'pulocationid', NULL),
           if(ratecodeid IS NULL, 'ratecodeid', NULL),
           if(store_and_fwd_flag IS NULL, 'store_and_fwd_flag', NULL),
           if(taxi IS NULL, 'taxi', NULL),
           if(tip_amount IS NULL, 'tip_amount', NULL),
           if(tolls_amount IS NULL, 'tolls_amount', NULL),
           if(tpep_dropoff_datetime IS NULL, 'tpep_dropoff_datetime', NULL),
           if(tpep_pickup_datetime IS NULL, 'tpep_pickup_datetime', NULL),
           if(trip_distance IS NULL, 'trip_distance', NULL),
           if(vendorid IS NULL, 'vendorid', NULL)
       ) AS null_columns,
       concat_ws(',',
           if(airport_fee IS NOT NULL AND cents[8] IS NULL, 'airport_fee', NULL),
           if(congestion_surcharge IS NOT NULL AND cents[6] IS NULL, 'congestion_surcharge', NULL),
           if(extra IS NOT NULL AND cents[2] IS NULL, 'extra', NULL),
           if(fare_amount IS NOT NULL AND cents[1] IS NULL, 'fare_amount', NULL),
           if(improvement_surcharge IS NOT NULL AND cents[7] IS NULL, 'improvement_surcharge', NULL),
           if(mta_tax IS NOT NULL AND cents[3] IS NULL, 'mta_tax', NULL),
           if(tip_amount IS NOT NULL AND cents[4] IS NULL, 'tip_amount', NULL),
           if(tolls_amount IS NOT NULL AND cents[5] IS NULL, 'tolls_amount', NULL)
       ) AS unreadable_columns
FROM rejected
