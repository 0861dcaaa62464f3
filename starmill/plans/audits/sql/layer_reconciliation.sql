-- uses: priced_rows
SELECT dataset, date AS full_date, count(*) AS bronze_rows, count(*) FILTER (complete) AS fact_rows,
       bronze_rows - fact_rows AS dropped_rows,
       coalesce(sum(list_sum(cents)) FILTER (complete), 0)::DECIMAL(28, 2) AS revenue_cents,
       coalesce(sum(list_sum(units)) FILTER (complete), 0)::DECIMAL(28, 2) AS revenue_whole,
       (revenue_whole - revenue_cents)::DECIMAL(28, 2) AS rounding_gap
FROM priced_rows
WHERE dataset <> 'synced_trips'
GROUP BY dataset, date
