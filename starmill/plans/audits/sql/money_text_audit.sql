-- uses: loaded_rows
WITH cells AS (
    SELECT dataset, column_name, text, true AS present,
           CASE WHEN regexp_full_match(text, ' *[+-]?(0*[0-9]{1,12}([.,][0-9]*)?|[.,][0-9]+) *')
               THEN replace(text, ',', '.')
           END::DECIMAL(18, 2) AS amount
    FROM loaded_rows UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
        congestion_surcharge, airport_fee
    ))
), audited AS (
    FROM unnest(['bronze_yellow', 'bronze_green']) AS feeds(dataset), unnest([
        'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount',
        'congestion_surcharge', 'airport_fee'
    ]) AS money(column_name)
)
SELECT dataset, column_name,
       count(present) - count(text) AS null_cells,
       count(text) - count(amount) AS unreadable_cells,
       count(amount) FILTER (text LIKE '%,%') AS comma_cells,
       count(amount) FILTER (text LIKE '%.%') AS point_cells,
       count(amount) - comma_cells - point_cells AS whole_cells,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM audited LEFT JOIN cells USING (dataset, column_name)
GROUP BY dataset, column_name
