-- uses: bronze_checks, check_each_dataset
SELECT * FROM bronze_checks UNION ALL SELECT * FROM check_each_dataset
