-- uses: loaded_rows
SELECT row_number() OVER (ORDER BY pulocationid, dolocationid) AS route_id,
       pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id
FROM loaded_rows
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
