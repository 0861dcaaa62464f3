-- uses: dim_location
SELECT locationid FROM dim_location
