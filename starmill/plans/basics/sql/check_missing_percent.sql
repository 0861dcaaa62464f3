-- uses: null_percents
SELECT dataset, NULL::VARCHAR AS check_name, 'missing_percent' AS metric, column_name, null_percent AS value,
       comparison, threshold::DOUBLE AS threshold, if(comparison = '<', value < threshold, value = threshold) AS passed
FROM null_percents
JOIN (VALUES ('passenger_count', '<', 10), ('taxi', '=', 0)) AS limits(column_name, comparison, threshold)
    USING (column_name)
WHERE dataset = 'bronze_yellow'
