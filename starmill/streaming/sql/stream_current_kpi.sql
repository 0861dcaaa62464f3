-- uses: priced_rows
SELECT date AS full_date, taxi, count(*) AS trips, sum(list_sum(cents))::DECIMAL(28, 2) AS revenue
FROM priced_rows
WHERE complete AND dataset = 'synced_trips'
GROUP BY date, taxi
