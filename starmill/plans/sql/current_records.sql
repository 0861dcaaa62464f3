-- The latest state of each delivered record, unless it is a deletion.
SELECT * EXCLUDE (is_deleted)
FROM synced_trips
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY synced_at DESC) = 1 AND NOT is_deleted
