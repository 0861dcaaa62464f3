-- uses: gated_refresh
SELECT * REPLACE (if(status = 'written' AND table_name LIKE 'silver_dim%', 'reused', status) AS status)
FROM gated_refresh
