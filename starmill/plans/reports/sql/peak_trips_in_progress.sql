-- uses: complete_trips
WITH forward AS (
    FROM complete_trips WHERE micros > 0
), started AS (
    SELECT DISTINCT taxi, pickup_datetime, count(*) OVER (PARTITION BY taxi ORDER BY pickup_datetime) AS begun
    FROM forward
), finished AS (
    SELECT DISTINCT taxi, dropoff_datetime, count(*) OVER (PARTITION BY taxi ORDER BY dropoff_datetime) AS ended
    FROM forward
)
SELECT started.taxi, pickup_datetime::DATE AS pickup_day, begun - coalesce(ended, 0) AS peak_trips,
       pickup_datetime AS peak_at
FROM started ASOF LEFT JOIN finished ON started.taxi = finished.taxi AND pickup_datetime >= dropoff_datetime
QUALIFY row_number() OVER (PARTITION BY started.taxi, pickup_day ORDER BY peak_trips DESC, peak_at) = 1
