-- uses: check_each_dataset
SELECT 'check_codes' AS test, if(bool_and(passed), 'success', 'failed') AS status,
       count(*) FILTER (NOT passed) AS result
FROM check_each_dataset
