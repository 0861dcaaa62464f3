SELECT feed, hour_start,
       count(*) FILTER (synced_at <= hour_start + INTERVAL 49 HOUR) AS on_time_rows,
       count(*) FILTER (synced_at > hour_start + INTERVAL 49 HOUR) AS late_rows
FROM (SELECT DISTINCT *, date_trunc('hour', tpep_pickup_datetime) AS hour_start FROM synced_trips)
WHERE NOT is_deleted AND hour_start IS NOT NULL
GROUP BY ALL
