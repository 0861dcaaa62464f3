-- Both bronze tables, each row with its table's name.
SELECT 'bronze_yellow' AS dataset, * FROM bronze_yellow
UNION ALL BY NAME
SELECT 'bronze_green' AS dataset, * FROM bronze_green
