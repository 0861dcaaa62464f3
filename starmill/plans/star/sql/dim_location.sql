-- uses: dim_location_keep_null
SELECT * FROM dim_location_keep_null WHERE locationid IS NOT NULL
