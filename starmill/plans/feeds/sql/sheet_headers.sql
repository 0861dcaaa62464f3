-- uses: sheet_cells, required_names
-- Every sheet with the names in its header, and the required ones that are not among them.
SELECT sheet_id, coalesce([lower(trim(cell, ' ')) FOR cell IN cells], []) AS names,
       [name FOR name IN required IF NOT list_contains(names, name)] AS absent,
       [name FOR name IN list_distinct(names) IF NOT list_contains(required || ['total_amount', ''], name)] AS surplus
FROM (SELECT DISTINCT sheet_id FROM sheet_lines)
LEFT JOIN (SELECT * FROM sheet_cells WHERE line_no = 1) USING (sheet_id),
     (SELECT list(column_name ORDER BY column_name) AS required FROM required_names)
