-- uses: priced_rows, required_names
-- What a refresh of an empty warehouse reports: run 1 on bronze, run 2 with the current records added.
WITH offered AS (
    SELECT run, * EXCLUDE (run) REPLACE (if(dataset = 'synced_trips', 'bronze_' || feed, dataset) AS dataset)
    FROM priced_rows, range(1, 3) AS runs(run)
    WHERE dataset <> 'synced_trips' OR (run = 2 AND feed IN ('yellow', 'green'))
), filled AS (
    SELECT run, dataset, count(*) AS row_count, count(COLUMNS(* EXCLUDE (run, dataset))) FROM offered GROUP BY ALL
), feeds AS (
    SELECT run, dataset, row_count, count(*) FILTER (10 * (row_count - cells) >= row_count) AS failed_checks
    FROM filled UNPIVOT (cells FOR column_name IN (COLUMNS(* EXCLUDE (run, dataset, row_count))))
    JOIN required_names USING (column_name)
    GROUP BY ALL
), sizes AS (
    SELECT run, count(DISTINCT passenger_count) AS counts, count(DISTINCT date) AS days,
           count(DISTINCT payment_type) AS payments,
           len(list_distinct(list(DISTINCT pulocationid) || list(DISTINCT dolocationid))) AS zones,
           (count(taxi) < count(dataset))::BIGINT AS null_colours, count(DISTINCT taxi) + null_colours AS colours,
           count(*) FILTER (complete) AS trips,
           run NOT IN (SELECT run FROM feeds WHERE failed_checks > 0) AS bronze_passed
    FROM range(1, 3) AS runs(run) LEFT JOIN offered USING (run)
    GROUP BY run
), built AS (
    SELECT run, layer, table_name, size, failures, bronze_passed AND (layer = 'silver' OR null_colours = 0) AS written
    FROM sizes, LATERAL (
        VALUES ('silver', 'silver_dim_passenger_count', counts, 0),
               ('silver', 'silver_dim_taxi', colours, null_colours),
               ('silver', 'silver_dim_date', days, 0),
               ('silver', 'silver_dim_payment_type', payments, 0),
               ('silver', 'silver_dim_location', zones, 0),
               ('silver', 'silver_fact_table', trips, NULL),
               ('gold', 'gold_general_kpi', trips, NULL),
               ('gold', 'gold_map_analysis', trips * colours, NULL)
    ) AS outputs(layer, table_name, size, failures)
)
SELECT run, 'bronze' AS layer, dataset AS table_name, 'checked' AS status,
       coalesce(row_count, 0) AS row_count, coalesce(failed_checks, 0) AS failed_checks
FROM (SELECT run, unnest(['bronze_yellow', 'bronze_green']) AS dataset FROM sizes) LEFT JOIN feeds USING (run, dataset)
UNION ALL
SELECT run, layer, table_name, if(written, 'written', 'skipped'), if(written, size, NULL), if(written, failures, NULL)
FROM built
