-- uses: complete_trips
SELECT dataset, vendor_id, (total_amount - stated_total)::DECIMAL(18, 2) AS difference, count(*) AS trips,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY dataset, vendor_id) AS percent,
       min(full_date) AS first_date, max(full_date) AS last_date
FROM complete_trips
WHERE stated_total IS NOT NULL
GROUP BY dataset, vendor_id, difference
QUALIFY difference <> 0
