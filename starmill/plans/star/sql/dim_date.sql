-- uses: dim_date_keep_null
SELECT * FROM dim_date_keep_null WHERE full_date IS NOT NULL
