-- uses: dim_location_keep_null
SELECT pulocationid, zonename, borough, servicezone, affluencerating
FROM bronze_yellow JOIN dim_location_keep_null ON locationid IS NOT DISTINCT FROM pulocationid
