-- uses: complete_trips
SELECT taxi, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
       abs(total_amount) AS amount,
       count(*) FILTER (total_amount > 0) AS originals, count(*) FILTER (total_amount < 0) AS reversals,
       greatest(-sum(sign(total_amount)), 0)::BIGINT AS unmatched_reversals,
       sum(total_amount)::DECIMAL(28, 2) AS net_amount
FROM complete_trips
GROUP BY ALL
HAVING min(total_amount) < 0
