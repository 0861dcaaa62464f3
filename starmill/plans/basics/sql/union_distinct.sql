-- uses: loaded_rows
SELECT DISTINCT ratecodeid FROM loaded_rows WHERE ratecodeid IS NOT NULL
