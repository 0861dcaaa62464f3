-- uses: loaded_rows
SELECT row_number() OVER (ORDER BY date NULLS LAST) AS date_id, date AS full_date,
       month(date)::INT AS month, day(date)::INT AS day, dayname(date) AS dayofweek
FROM loaded_rows
GROUP BY date
