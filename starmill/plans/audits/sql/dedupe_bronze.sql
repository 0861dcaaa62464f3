-- uses: loaded_rows
SELECT *, count(*) AS copies FROM loaded_rows GROUP BY ALL
