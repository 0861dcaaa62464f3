-- uses: loaded_rows
SELECT row_number() OVER (ORDER BY passenger_count) AS passenger_count_id, passenger_count
FROM loaded_rows
GROUP BY passenger_count
HAVING count(passenger_count) > 0
