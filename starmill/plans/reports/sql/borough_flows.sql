-- uses: star_wide_trips
SELECT taxi, pickup_borough,
       count(*) FILTER (dropoff_borough = 'Manhattan') AS to_manhattan,
       count(*) FILTER (dropoff_borough = 'Brooklyn') AS to_brooklyn,
       count(*) FILTER (dropoff_borough = 'Queens') AS to_queens,
       count(*) FILTER (dropoff_borough = 'Bronx') AS to_bronx,
       count(*) FILTER (dropoff_borough = 'Unknown') AS to_unknown,
       count(*) AS trips
FROM star_wide_trips
GROUP BY ALL
