-- The cells of every well-formed line, without their quotes.
SELECT sheet_id, line_no, feed, [
    CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
    FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
] AS cells
FROM sheet_lines
WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
