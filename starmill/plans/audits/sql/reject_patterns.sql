-- uses: fact_rejects
SELECT dataset, null_columns, unreadable_columns, count(*) AS row_count, count(DISTINCT date) AS days,
       min(date) AS first_date, max(date) AS last_date
FROM fact_rejects
GROUP BY ALL
