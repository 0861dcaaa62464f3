-- uses: complete_trips
WITH counts AS (
    SELECT count(*) AS trips,
           count(*) FILTER (micros <= 0) AS time_order,
           count(*) FILTER (micros > 24 * 3600e6) AS duration,
           count(*) FILTER (NOT (trip_distance > 0 AND trip_distance <= 100)) AS distance,
           count(*) FILTER (passenger_count NOT BETWEEN 1 AND 6) AS passengers,
           count(*) FILTER (total_amount < 0) AS total,
           count(*) FILTER (store_and_fwd_flag NOT IN ('Y', 'N')) AS flag,
           count(*) FILTER (full_date <> pickup_datetime::DATE) AS date
    FROM complete_trips
)
SELECT check_name, trips, violations, 100 * violations / greatest(trips, 1) AS percent, violations = 0 AS passed
FROM counts UNPIVOT (violations FOR check_name IN (COLUMNS(* EXCLUDE trips)))
