-- uses: complete_trips
WITH RECURSIVE routes AS (
    SELECT pickup_location_id AS here, dropoff_location_id AS there,
           list(micros // 1000000 ORDER BY micros)[(count(*) + 1) // 2] AS duration
    FROM complete_trips
    WHERE here <> there AND micros // 1000000 BETWEEN 60 AND 10800
    GROUP BY here, there
    HAVING count(*) >= 3
), paths(origin_id, destination_id, travel_seconds, legs) USING KEY (origin_id, destination_id) AS (
    SELECT zone, zone, 0::BIGINT, 0 FROM unnest([1, 50, 100]) AS airports(zone)
    UNION ALL
    SELECT paths.origin_id, there, min(paths.travel_seconds + duration), min(paths.legs) + 1
    FROM paths
    JOIN routes ON here = paths.destination_id
    LEFT JOIN recurring.paths AS known ON known.origin_id = paths.origin_id AND known.destination_id = there
    WHERE known.origin_id IS NULL OR paths.travel_seconds + duration < known.travel_seconds
    GROUP BY paths.origin_id, there
)
SELECT * FROM paths WHERE origin_id <> destination_id
