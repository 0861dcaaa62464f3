SELECT date, count(*) AS row_count
FROM bronze_yellow
WHERE date IS NOT NULL
GROUP BY date
QUALIFY row_count > avg(count(*)) OVER (PARTITION BY year(date), month(date))
