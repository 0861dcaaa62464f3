-- uses: table_sizes, null_percents, required_names
-- The 21 bronze checks, applied to each trip table.
WITH measured AS (
    SELECT dataset, column_name, null_percent
    FROM (SELECT * FROM table_sizes, required_names) LEFT JOIN null_percents USING (dataset, column_name)
)
SELECT dataset, 'Check rate of null values in ' || upper(column_name) AS check_name, 'missing_percent' AS metric,
       column_name, null_percent AS value, '<' AS comparison, 10::DOUBLE AS threshold,
       coalesce(null_percent < 10, false) AS passed
FROM measured
UNION ALL
SELECT dataset, NULL, 'required_columns', '*', count(*) - count(null_percent), '=', 0, count(*) = count(null_percent)
FROM measured
GROUP BY dataset
