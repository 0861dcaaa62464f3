-- uses: table_sizes, stored_columns
SELECT dataset, row_count, count(*)::INT AS column_count
FROM table_sizes JOIN stored_columns USING (dataset)
WHERE dataset <> 'synced_trips'
GROUP BY ALL
