-- uses: priced_rows
WITH sides AS (
    SELECT dataset = 'synced_trips' AS is_new, vendorid, passenger_count, ratecodeid, payment_type, pulocationid,
           trip_distance, cents[1] AS fare_amount
    FROM priced_rows
), counts AS (
    SELECT column_name, value, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows
    FROM sides UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE is_new)))
    GROUP BY ALL
), shares AS (
    SELECT *, abs(old_rows / sum(old_rows) OVER whole - new_rows / sum(new_rows) OVER whole) AS gap,
           abs(sum(old_rows) OVER so_far / sum(old_rows) OVER whole
               - sum(new_rows) OVER so_far / sum(new_rows) OVER whole) AS cumulative_gap
    FROM counts
    WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY value)
)
SELECT column_name,
       if(column_name IN ('trip_distance', 'fare_amount'), 'kolmogorov_smirnov', 'total_variation') AS measure,
       coalesce(sum(old_rows), 0)::BIGINT AS old_values, coalesce(sum(new_rows), 0)::BIGINT AS new_values,
       CASE WHEN old_values > 0 AND new_values > 0
           THEN if(measure = 'total_variation', sum(gap) / 2, max(cumulative_gap))
       END AS distance
FROM unnest([
    'vendorid', 'passenger_count', 'ratecodeid', 'payment_type', 'pulocationid', 'trip_distance', 'fare_amount'
]) AS compared(column_name)
LEFT JOIN shares USING (column_name)
GROUP BY column_name
