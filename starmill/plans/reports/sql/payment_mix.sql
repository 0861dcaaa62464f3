-- uses: complete_trips, dim_location, dim_payment_type
SELECT taxi, affluencerating, payment_type, name, count(*) AS trips,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY taxi, affluencerating) AS percent,
       sum(tip_amount)::DECIMAL(28, 2) AS tips,
       if(sum(fare_amount) > 0, 100 * sum(tip_amount) / sum(fare_amount), NULL) AS tip_percent
FROM complete_trips JOIN dim_location ON locationid = pickup_location_id JOIN dim_payment_type USING (payment_type)
GROUP BY taxi, affluencerating, payment_type, name
