-- uses: current_records
SELECT * FROM current_records
