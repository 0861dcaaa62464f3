-- uses: sheet_cells, sheet_headers
WITH named AS (
    SELECT sheet_id, line_no, feed, name, nullif(cells[list_position(names, name)], '') AS cell
    FROM sheet_cells JOIN sheet_headers USING (sheet_id), unnest(list_distinct(names)) AS header(name)
    WHERE line_no <> 1 AND len(absent) = 0 AND len(cells) = len(names)
), judged AS (
    SELECT *, cell IS NULL OR CASE
        WHEN name IN ('vendorid', 'pulocationid', 'dolocationid')
            THEN regexp_full_match(cell, '-?\d+') AND TRY_CAST(cell AS INT) IS NOT NULL
        WHEN name = 'payment_type'
            THEN regexp_full_match(cell, '-?\d+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL
        WHEN name IN ('passenger_count', 'trip_distance', 'ratecodeid')
            THEN regexp_full_match(cell, '-?\d+([.,]\d+)?')
        WHEN name IN ('tpep_pickup_datetime', 'tpep_dropoff_datetime', 'date')
            THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d(\.\d{1,6})?)?')
                AND (name = 'date' OR length(cell) > 10)
                AND cell[1:4] <> '0000' AND cell[12:13] <> '24' AND TRY_CAST(cell AS TIMESTAMP) IS NOT NULL
        ELSE true
    END AS sound
    FROM named
), accepted AS (
    SELECT sheet_id, line_no, feed, map(list(name), list(cell)) AS c
    FROM judged GROUP BY ALL HAVING bool_and(sound)
)
SELECT sheet_id, line_no, feed, c['vendorid']::INT AS vendorid,
       c['tpep_pickup_datetime']::TIMESTAMP AS tpep_pickup_datetime,
       c['tpep_dropoff_datetime']::TIMESTAMP AS tpep_dropoff_datetime,
       replace(c['passenger_count'], ',', '.')::DOUBLE AS passenger_count,
       replace(c['trip_distance'], ',', '.')::DOUBLE AS trip_distance,
       replace(c['ratecodeid'], ',', '.')::DOUBLE AS ratecodeid,
       c['store_and_fwd_flag'] AS store_and_fwd_flag,
       c['pulocationid']::INT AS pulocationid, c['dolocationid']::INT AS dolocationid,
       c['payment_type']::BIGINT AS payment_type,
       c['fare_amount'] AS fare_amount, c['extra'] AS extra, c['mta_tax'] AS mta_tax,
       c['tip_amount'] AS tip_amount, c['tolls_amount'] AS tolls_amount,
       c['improvement_surcharge'] AS improvement_surcharge, c['total_amount'] AS total_amount,
       c['congestion_surcharge'] AS congestion_surcharge, c['airport_fee'] AS airport_fee,
       c['date']::TIMESTAMP::DATE AS date, c['taxi'] AS taxi
FROM accepted
