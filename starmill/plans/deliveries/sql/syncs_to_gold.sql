-- uses: gate_each_sync, loaded_rows
WITH counting_records AS (
    FROM synced_trips SEMI JOIN (FROM gate_each_sync WHERE status = 'accepted') USING (synced_at)
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY synced_at DESC) = 1 AND NOT is_deleted
), bronze_yellow AS (
    SELECT * EXCLUDE (dataset) FROM loaded_rows
), bronze_green AS (
    SELECT * EXCLUDE (record_id, synced_at, feed, is_deleted) FROM counting_records
)
FROM ({{gold_general_kpi}})
