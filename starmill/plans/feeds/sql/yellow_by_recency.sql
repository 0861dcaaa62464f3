-- Yellow records since the cutoff, numbered from the latest; ties follow the other columns.
SELECT *, tpep_pickup_datetime::DATE AS date,
       row_number() OVER (ORDER BY tpep_pickup_datetime DESC, raw_yellow) AS recency
FROM raw_yellow
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01'
