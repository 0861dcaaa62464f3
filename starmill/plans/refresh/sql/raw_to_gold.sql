-- uses: prepare_yellow, prepare_green, required_names
WITH loaded AS (
    SELECT * REPLACE (nullif(store_and_fwd_flag, '') AS store_and_fwd_flag)
    FROM (FROM prepare_yellow UNION ALL FROM prepare_green)
), filled AS (
    SELECT taxi AS feed, count(*) AS row_count, count(COLUMNS(*)) FROM loaded GROUP BY loaded.taxi
), failures AS (
    FROM filled UNPIVOT (cells FOR column_name IN (COLUMNS(* EXCLUDE (feed, row_count))))
    JOIN required_names USING (column_name)
    WHERE 10 * (row_count - cells) >= row_count
), priced AS (
    SELECT date, taxi, trip_distance, [
        round(charge)::DECIMAL(18, 0)
        FOR charge IN [
            fare_amount, extra, mta_tax, tip_amount, tolls_amount, congestion_surcharge,
            improvement_surcharge, airport_fee
        ]
        IF abs(charge) < 1e12
    ] AS units
    FROM loaded
    WHERE COLUMNS(* EXCLUDE total_amount) IS NOT NULL
)
SELECT date AS full_date, taxi, units[1] AS fare_amount, list_sum(units)::DECIMAL(18, 0) AS total_amount,
       trip_distance, units[6] AS congestion_surcharge, units[7] AS improvement_surcharge
FROM priced
WHERE len(units) = 8 AND NOT EXISTS (FROM failures)
