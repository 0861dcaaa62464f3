-- uses: required_names
WITH states AS (
    SELECT DISTINCT * FROM synced_trips
), filled AS (
    SELECT synced_at, feed, count(*) AS row_count, count(COLUMNS(* EXCLUDE (synced_at, feed)))
    FROM states WHERE NOT states.is_deleted GROUP BY ALL
), failures AS (
    SELECT synced_at, count(*) AS failed
    FROM filled UNPIVOT (cells FOR column_name IN (COLUMNS(* EXCLUDE (synced_at, feed, row_count))))
    JOIN required_names USING (column_name)
    WHERE 10 * (row_count - cells) >= row_count
    GROUP BY synced_at
)
SELECT synced_at, count(*) AS records, coalesce(failed, 0) AS failed_checks,
       if(failed IS NULL, 'accepted', 'held') AS status
FROM states LEFT JOIN failures USING (synced_at)
GROUP BY synced_at, failed
