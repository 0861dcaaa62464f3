-- uses: prepare_yellow
SELECT * FROM prepare_yellow
