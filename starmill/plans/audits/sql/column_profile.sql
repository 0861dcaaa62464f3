-- uses: counted_values, stored_columns
SELECT dataset, column_name,
       coalesce(sum(row_count) FILTER (spelling IS NULL), 0)::BIGINT AS null_cells,
       count(spelling) AS distinct_values,
       coalesce(max(row_count) FILTER (spelling IS NOT NULL), 0) AS top_value_rows,
       min(number_value) AS min_number, max(number_value) AS max_number, max(length(text_value))::INT AS max_length
FROM stored_columns LEFT JOIN counted_values USING (dataset, column_name)
WHERE dataset LIKE 'bronze%'
GROUP BY ALL
