-- uses: loaded_rows, table_sizes
WITH faults AS (
    SELECT dataset, row_count,
           count(*) FILTER (loaded_rows.payment_type NOT BETWEEN 0 AND 6) AS payment_type,
           count(*) FILTER (loaded_rows.store_and_fwd_flag NOT IN ('Y', 'N')) AS store_and_fwd_flag,
           count(*) FILTER (loaded_rows.taxi NOT IN ('YELLOW', 'GREEN')) AS taxi
    FROM table_sizes LEFT JOIN loaded_rows USING (dataset)
    WHERE dataset LIKE 'bronze%'
    GROUP BY ALL
)
SELECT dataset, check_name, 'invalid_percent' AS metric, column_name, 100 * cells / greatest(row_count, 1) AS value,
       '=' AS comparison, 0::DOUBLE AS threshold, cells = 0 AS passed
FROM faults UNPIVOT (cells FOR column_name IN (payment_type, store_and_fwd_flag, taxi))
JOIN (
    VALUES ('payment_type', 'Payment code is listed'), ('store_and_fwd_flag', 'Flag is Y or N'),
           ('taxi', 'Colour is known')
) AS titles(column_name, check_name) USING (column_name)
