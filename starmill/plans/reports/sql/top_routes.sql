-- uses: complete_trips
SELECT date_trunc('month', full_date)::DATE AS month_start, taxi,
       (row_number() OVER (
           PARTITION BY month_start, taxi ORDER BY count(*) DESC, pickup_location_id, dropoff_location_id
       ))::INT AS position,
       pickup_location_id, dropoff_location_id, count(*) AS trips, sum(total_amount)::DECIMAL(28, 2) AS revenue
FROM complete_trips
GROUP BY month_start, taxi, pickup_location_id, dropoff_location_id
QUALIFY position <= 10
