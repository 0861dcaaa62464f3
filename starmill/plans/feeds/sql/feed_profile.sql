-- uses: stored_columns
WITH pickups AS (
    SELECT 'raw_yellow' AS dataset, tpep_pickup_datetime AS pickup FROM raw_yellow
    UNION ALL
    SELECT 'raw_green', lpep_pickup_datetime FROM raw_green
), widths AS (
    SELECT dataset, count(*)::INT AS column_count FROM stored_columns WHERE dataset LIKE 'raw%' GROUP BY dataset
)
SELECT widths.dataset, count(pickups.dataset) AS row_count, column_count,
       count(pickups.dataset) - count(pickup) AS null_pickups,
       count(*) FILTER (pickup >= TIMESTAMP '2024-01-01') AS rows_since_cutoff,
       count(DISTINCT pickup::DATE) FILTER (pickup >= TIMESTAMP '2024-01-01') AS days_since_cutoff,
       min(pickup) AS first_pickup, max(pickup) AS last_pickup
FROM widths LEFT JOIN pickups ON pickups.dataset = widths.dataset
GROUP BY ALL
