-- uses: priced_rows
WITH counted AS (
    SELECT *, count(*) AS copies FROM priced_rows WHERE complete AND dataset <> 'synced_trips' GROUP BY ALL
), kept AS (
    SELECT *, if(date = DATE '2024-01-18', 1, copies) AS copies_kept FROM counted
)
SELECT date AS full_date, sum(copies)::BIGINT AS rows_before, sum(copies_kept)::BIGINT AS rows_after,
       sum(copies_kept * list_sum(units))::DECIMAL(28, 0) AS total_amount
FROM kept
GROUP BY date
