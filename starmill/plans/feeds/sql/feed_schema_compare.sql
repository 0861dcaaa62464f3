-- uses: stored_columns
SELECT column_name,
       max(column_type) FILTER (dataset = 'raw_yellow') AS yellow_type,
       max(column_type) FILTER (dataset = 'raw_green') AS green_type,
       max(column_type) FILTER (dataset = 'bronze_yellow') AS bronze_type,
       coalesce(yellow_type = green_type, false) AS feeds_agree
FROM stored_columns
WHERE dataset IN ('raw_yellow', 'raw_green', 'bronze_yellow')
GROUP BY column_name
