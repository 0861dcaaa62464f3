-- uses: gated_refresh
SELECT table_name, status, row_count FROM gated_refresh WHERE table_name = 'silver_dim_date'
