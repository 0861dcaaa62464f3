-- uses: rule_scan
SELECT if(grouping(suite) = 1, 'all', 'suite') AS scope, coalesce(suite, '*') AS test,
       if(count(*) FILTER (NOT passed) = 0, 'success', 'failed') AS status,
       count(*) FILTER (NOT passed) AS result, count(*) AS checks
FROM rule_scan
GROUP BY ROLLUP (suite)
