-- uses: priced_rows
SELECT date AS full_date, taxi, count(*) AS trips, sum(list_sum(cents))::DECIMAL(28, 2) AS revenue,
       CASE count(record_id) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS outcome
FROM priced_rows
WHERE complete
GROUP BY date, taxi
