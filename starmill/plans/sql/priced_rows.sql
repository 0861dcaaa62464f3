-- uses: loaded_rows, current_records
-- Bronze rows and current records, each with its eight charges in cents and in whole units.
WITH texts AS (
    SELECT *, [
        replace(trim(charge, ' '), ',', '.')
        FOR charge IN [
            fare_amount, extra, mta_tax, tip_amount, tolls_amount, congestion_surcharge,
            improvement_surcharge, airport_fee, total_amount
        ]
    ] AS spelled
    FROM (SELECT * FROM loaded_rows UNION ALL BY NAME SELECT 'synced_trips' AS dataset, * FROM current_records)
), amounts AS (
    SELECT * EXCLUDE (spelled), [
        CASE WHEN regexp_full_match(amount, '[+-]?(0*[0-9]{1,12}(\.[0-9]*)?|\.[0-9]+)') THEN amount END
        FOR amount IN spelled
    ] AS readable
    FROM texts
)
SELECT * EXCLUDE (readable),
       readable[1:8]::DECIMAL(18, 2)[] AS cents,
       readable[1:8]::DECIMAL(18, 0)[] AS units,
       readable[9]::DECIMAL(18, 2) AS stated_total,
       list_count(readable[1:8]) = 8
           AND vendorid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
           AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL AND ratecodeid IS NOT NULL
           AND store_and_fwd_flag IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
           AND payment_type IS NOT NULL AND date IS NOT NULL AND taxi IS NOT NULL AS complete
FROM amounts
