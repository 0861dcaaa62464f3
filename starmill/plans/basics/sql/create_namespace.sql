-- uses: table_sizes
SELECT dataset AS table_name, row_count FROM table_sizes WHERE dataset LIKE 'bronze%'
