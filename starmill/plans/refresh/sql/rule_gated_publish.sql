-- uses: rule_scan, table_sizes, complete_trips, dim_passenger_count, dim_taxi, dim_date, dim_payment_type, dim_location
WITH feeds AS (
    SELECT run_no, sizes.dataset, row_count, count(*) FILTER (NOT passed) AS failed_checks
    FROM (VALUES (1, 'codes'), (2, 'tags'), (3, 'zones')) AS runs(run_no, suite)
    JOIN table_sizes AS sizes ON sizes.dataset LIKE 'bronze%'
    LEFT JOIN rule_scan AS rule ON rule.suite = runs.suite AND lower(rule.dataset) = sizes.dataset
    GROUP BY ALL
), fact AS (
    SELECT count(*) AS trips, count(*) FILTER (dropoff_location_id NOT BETWEEN 1 AND 265) AS strays FROM complete_trips
), gates AS (
    SELECT run_no, trips, sum(failed_checks) = 0 AS bronze_passed,
           strays = 0 OR (run_no = 3 AND 10 * strays < trips) AS silver_passed
    FROM feeds, fact GROUP BY ALL
), built AS (
    SELECT run_no, layer, table_name, size, failures, bronze_passed AND (layer = 'silver' OR silver_passed) AS written
    FROM gates, LATERAL (
        SELECT 'silver', 'silver_dim_passenger_count', count(*), 0 FROM dim_passenger_count
        UNION ALL SELECT 'silver', 'silver_dim_taxi', count(*), 0 FROM dim_taxi
        UNION ALL SELECT 'silver', 'silver_dim_date', count(*), 0 FROM dim_date
        UNION ALL SELECT 'silver', 'silver_dim_payment_type', count(*), 0 FROM dim_payment_type
        UNION ALL SELECT 'silver', 'silver_dim_location', count(*), 0 FROM dim_location
        UNION ALL SELECT 'silver', 'silver_fact_table', trips, (NOT silver_passed)::INT
        UNION ALL SELECT 'gold', 'gold_general_kpi', trips, NULL
        UNION ALL SELECT 'gold', 'gold_map_analysis', trips * count(*), NULL FROM dim_taxi
    ) AS outputs(layer, table_name, size, failures)
)
SELECT run_no, 'bronze' AS layer, dataset AS table_name, 'checked' AS status, row_count, failed_checks FROM feeds
UNION ALL
SELECT run_no, layer, table_name, if(written, 'written', 'skipped'),
       if(written, size, NULL), if(written, failures, NULL)
FROM built
