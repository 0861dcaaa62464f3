-- uses: loaded_rows, dim_location
SELECT pulocationid, (SELECT borough FROM dim_location WHERE locationid = pulocationid) AS pickup_borough,
       dolocationid, (SELECT borough FROM dim_location WHERE locationid = dolocationid) AS dropoff_borough
FROM loaded_rows
