-- uses: complete_trips, dim_location
SELECT pickup_location_id, zonename, borough, affluencerating, count(*) AS trips,
       sum(total_amount)::DECIMAL(28, 2) AS revenue, avg(trip_distance) AS avg_distance,
       count(DISTINCT dropoff_location_id) AS destinations,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY borough) AS borough_percent,
       (rank() OVER (PARTITION BY borough ORDER BY count(*) DESC))::INT AS borough_rank
FROM complete_trips JOIN dim_location ON locationid = pickup_location_id
GROUP BY pickup_location_id, zonename, borough, affluencerating
