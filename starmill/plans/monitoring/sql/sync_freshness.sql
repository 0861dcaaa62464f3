WITH states AS (
    SELECT feed, synced_at, synced_at = min(synced_at) OVER (PARTITION BY record_id) AS is_new,
           if(is_new, (epoch_us(synced_at) - epoch_us(tpep_pickup_datetime)) / 3600e6, NULL) AS lag_hours
    FROM (SELECT DISTINCT * FROM synced_trips)
)
SELECT feed, synced_at, count(*) AS records, count(*) FILTER (is_new) AS new_records,
       list(lag_hours ORDER BY lag_hours NULLS LAST)[(count(lag_hours) + 1) // 2] AS median_lag_hours,
       max(lag_hours) AS max_lag_hours, count(*) FILTER (lag_hours > 48) AS late_records
FROM states
GROUP BY ALL
