-- uses: stored_columns, null_percents
SELECT column_name,
       max(column_type) FILTER (dataset = 'raw_yellow') AS left_type,
       max(column_type) FILTER (dataset = 'raw_green') AS right_type,
       max(null_percent) FILTER (dataset = 'raw_yellow') AS left_nulls,
       max(null_percent) FILTER (dataset = 'raw_green') AS right_nulls
FROM stored_columns JOIN null_percents USING (dataset, column_name)
WHERE dataset LIKE 'raw%'
GROUP BY column_name
