-- uses: yellow_by_recency
WITH trips AS (
    SELECT row_number() OVER (PARTITION BY date ORDER BY recency) <= 3000 AS kept,
           hour(tpep_pickup_datetime) AS pickup_hour, pulocationid, payment_type, trip_distance, fare_amount
    FROM yellow_by_recency
), counts AS (
    SELECT column_name, value, count(*) AS feed_rows, count(*) FILTER (kept) AS kept_rows
    FROM trips UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE kept)))
    GROUP BY ALL
), gaps AS (
    SELECT *, feed_rows / sum(feed_rows) OVER whole - kept_rows / sum(kept_rows) OVER whole AS gap
    FROM counts WINDOW whole AS (PARTITION BY column_name)
), summed AS (
    SELECT *, sum(gap) OVER (PARTITION BY column_name ORDER BY value) AS cumulative_gap FROM gaps
)
SELECT column_name,
       if(column_name IN ('trip_distance', 'fare_amount'), 'kolmogorov_smirnov', 'total_variation') AS measure,
       coalesce(sum(feed_rows), 0)::BIGINT AS feed_values, coalesce(sum(kept_rows), 0)::BIGINT AS kept_values,
       if(measure = 'total_variation', sum(abs(gap)) / 2, max(abs(cumulative_gap))) AS distance
FROM unnest(['pickup_hour', 'pulocationid', 'payment_type', 'trip_distance', 'fare_amount']) AS compared(column_name)
LEFT JOIN summed USING (column_name)
GROUP BY column_name
