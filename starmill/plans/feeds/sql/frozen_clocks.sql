-- uses: stack_feeds
SELECT taxi, vendorid, tpep_pickup_datetime AS pickup_datetime, count(*) AS trips,
       (sum(count(*)) OVER meter_day - count(*)) / greatest(count(*) OVER meter_day - 1, 1) AS usual_trips
FROM stack_feeds
WHERE vendorid IS NOT NULL AND date IS NOT NULL
GROUP BY taxi, vendorid, date, tpep_pickup_datetime
WINDOW meter_day AS (PARTITION BY taxi, vendorid, date)
QUALIFY trips >= 20 AND trips >= 10 * usual_trips
