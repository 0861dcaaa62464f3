-- uses: star_wide_trips
SELECT dayofweek, payment_name, count(*) AS trips, sum(total_amount)::DECIMAL(28, 2) AS revenue
FROM star_wide_trips
GROUP BY ALL
