-- uses: rule_scan, loaded_rows, current_records
WITH extended AS (
    FROM loaded_rows
    UNION ALL BY NAME
    SELECT 'bronze_' || feed AS dataset, * EXCLUDE (record_id, synced_at, feed) FROM current_records
), second_scan AS (
    WITH bronze_yellow AS (SELECT * EXCLUDE (dataset) FROM extended WHERE dataset = 'bronze_yellow'),
         bronze_green AS (SELECT * EXCLUDE (dataset) FROM extended WHERE dataset = 'bronze_green')
    FROM ({{rule_scan}})
), runs AS (
    SELECT *, lag(passed) OVER (PARTITION BY rule_id ORDER BY run_no) AS passed_before
    FROM (SELECT 1 AS run_no, * FROM rule_scan UNION ALL SELECT 2, * FROM second_scan)
)
SELECT 'check_' || suite AS scan_name, run_no, rule_id, check_name, dataset, metric, column_name, value, passed,
       CASE WHEN run_no = 1 THEN 'first' WHEN passed = passed_before THEN 'same'
            WHEN passed THEN 'recovered' ELSE 'broke' END AS change,
       if(bool_and(passed) OVER (PARTITION BY suite, run_no), 'success', 'failed') AS scan_status
FROM runs JOIN (SELECT rule_id, check_name FROM quality_rules) USING (rule_id)
