-- uses: complete_trips
WITH RECURSIVE zones AS (
    SELECT DISTINCT unnest([pickup_location_id, dropoff_location_id]) AS locationid FROM complete_trips
), links AS (
    SELECT pickup_location_id AS locationid, dropoff_location_id AS main_destination_id
    FROM complete_trips
    WHERE pickup_location_id <> dropoff_location_id
    GROUP BY pickup_location_id, dropoff_location_id
    QUALIFY row_number() OVER (PARTITION BY pickup_location_id ORDER BY count(*) DESC, dropoff_location_id) = 1
), steps(here, there) AS (
    SELECT locationid, main_destination_id FROM links UNION SELECT main_destination_id, locationid FROM links
), reach(locationid, reached) AS (
    SELECT locationid, locationid FROM zones
    UNION
    SELECT locationid, there FROM reach JOIN steps ON here = reached
)
SELECT locationid, main_destination_id, min(reached) AS catchment_id, count(*) AS catchment_zones
FROM reach LEFT JOIN links USING (locationid)
GROUP BY ALL
