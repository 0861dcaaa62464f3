-- uses: gated_refresh, feed_checks, table_sizes
SELECT 'bronze' AS layer, replace(dataset, 'raw', 'bronze') AS table_name, 'checked' AS status, row_count,
       count(*) FILTER (NOT passed) AS failed_checks
FROM feed_checks JOIN table_sizes USING (dataset)
WHERE dataset LIKE 'raw%'
GROUP BY ALL
UNION ALL
SELECT layer, table_name, 'skipped', row_count, NULL FROM gated_refresh WHERE layer <> 'bronze'
