WITH states AS (
    SELECT DISTINCT record_id, synced_at, COLUMNS(* EXCLUDE (record_id, synced_at))::VARCHAR FROM synced_trips
), cells AS (
    SELECT record_id, synced_at, name,
           if(name IN ('passenger_count', 'trip_distance', 'ratecodeid') AND text = '-0.0', '0.0', text) AS cell,
           row_number() OVER in_time = 1 AS is_first, cell IS DISTINCT FROM lag(cell) OVER in_time AS differs
    FROM states UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (record_id, synced_at))))
    WINDOW in_time AS (PARTITION BY record_id, name ORDER BY synced_at)
), versions AS (
    SELECT record_id, synced_at, bool_or(name = 'is_deleted' AND cell = 'true') AS is_deleted,
           string_agg(name, ',' ORDER BY name) FILTER (differs AND NOT is_first) AS changed_columns
    FROM cells GROUP BY ALL HAVING bool_or(is_first OR differs)
)
SELECT record_id, (row_number() OVER in_time)::INT AS version, synced_at AS valid_from,
       lead(synced_at) OVER in_time AS valid_to, is_deleted, changed_columns
FROM versions
WINDOW in_time AS (PARTITION BY record_id ORDER BY synced_at)
