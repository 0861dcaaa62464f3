-- uses: prepare_green
SELECT * FROM prepare_green
