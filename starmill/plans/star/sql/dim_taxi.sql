-- uses: loaded_rows
SELECT row_number() OVER (ORDER BY taxi NULLS LAST) AS taxi_id, taxi FROM loaded_rows GROUP BY taxi
