-- uses: fact_rejects, complete_trips
SELECT if(count(*) = 0, 'written', 'failed') AS status,
       coalesce(sum(len(string_split(unreadable_columns, ','))), 0)::BIGINT AS unreadable_cells,
       count(*) AS unreadable_rows,
       if(count(*) = 0, (SELECT count(*) FROM complete_trips), NULL) AS fact_rows
FROM fact_rejects
WHERE unreadable_columns <> ''
