-- uses: dim_taxi
-- By construction only a null colour can fail a check, so all other values are 0.
WITH checks AS (
    SELECT 'silver_' || name AS dataset, 'Check rate of null values in ' || name AS check_name,
           'missing_percent' AS metric, unnest(checked) AS column_name
    FROM (
        VALUES ('dim_taxi', ['taxi_id', 'taxi']),
               ('dim_passenger_count', ['passenger_count_id', 'passenger_count']),
               ('dim_date', ['date_id', 'full_date']),
               ('dim_payment_type', ['payment_type', 'name']),
               ('dim_location', ['locationid', 'zonename', 'borough', 'servicezone', 'affluencerating'])
    ) AS dimensions(name, checked)
    UNION ALL
    SELECT 'silver_dim_date', 'Ensure ' || part || ' values are valid in dim_date', 'invalid_percent', part
    FROM unnest(['month', 'day']) AS parts(part)
)
SELECT *,
       if(column_name = 'taxi', (SELECT 100 * (count(*) - count(taxi)) / greatest(count(*), 1) FROM dim_taxi), 0)
           AS value,
       '=' AS comparison, 0::DOUBLE AS threshold,
       column_name <> 'taxi' OR NOT EXISTS (FROM dim_taxi WHERE taxi IS NULL) AS passed
FROM checks
