-- uses: complete_trips, dim_location
SELECT date_trunc('month', full_date)::DATE AS month_start, taxi, borough, count(*) AS trips,
       sum(total_amount)::DECIMAL(28, 2) AS revenue,
       count(DISTINCT (pickup_location_id, dropoff_location_id)) AS routes
FROM complete_trips JOIN dim_location ON locationid = pickup_location_id
GROUP BY CUBE (month_start, taxi, borough)
HAVING count(*) > 0
