-- uses: complete_trips
SELECT pickup_location_id, trips, fares[(50 * trips + 99) // 100] AS p50, fares[(90 * trips + 99) // 100] AS p90,
       fares[(99 * trips + 99) // 100] AS p99
FROM (
    SELECT pickup_location_id, count(*) AS trips, list(fare_amount ORDER BY fare_amount) AS fares
    FROM complete_trips GROUP BY ALL
)
