-- uses: feed_checks, table_sizes
SELECT *
FROM feed_checks JOIN table_sizes USING (dataset)
WHERE metric = 'required_columns' AND dataset <> 'synced_trips'
