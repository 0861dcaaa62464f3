-- uses: loaded_rows
WITH days AS (
    SELECT dataset, date AS full_date, count(*) AS row_count FROM loaded_rows WHERE date IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT if(count(*) >= 2, median(row_count), NULL) FROM days AS earlier
        WHERE earlier.dataset = days.dataset AND days.full_date - earlier.full_date IN (7, 14, 21, 28)
    ) AS baseline
    FROM days
)
SELECT *, CASE
    WHEN baseline IS NULL THEN 'unknown' WHEN row_count < baseline / 2 THEN 'low'
    WHEN row_count > 1.5 * baseline THEN 'high' ELSE 'normal'
END AS status
FROM compared
