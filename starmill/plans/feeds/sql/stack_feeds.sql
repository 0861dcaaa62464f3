-- uses: prepare_green
SELECT *, tpep_pickup_datetime::DATE AS date, 'YELLOW' AS taxi
FROM raw_yellow
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01'
UNION ALL
SELECT * FROM prepare_green
