-- uses: loaded_rows
SELECT * EXCLUDE (dataset) FROM loaded_rows
