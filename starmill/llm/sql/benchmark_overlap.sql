-- Every window of every document, looked up among the benchmark's passages.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS place, id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id AS id, false AS is_item, text FROM documents UNION ALL SELECT item_id, true, text FROM benchmark
    )
), runs AS MATERIALIZED (
    SELECT place, id, is_item, n_words, position,
           list(word) OVER (PARTITION BY place ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM (
        SELECT place, id, is_item, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS position
        FROM texts
    )
), passages AS (
    SELECT id AS item_id, run AS passage FROM runs WHERE is_item AND len(run) = least(n_words, 13)
), hits AS (
    SELECT place, item_id::VARCHAR AS item, unnest(range(position, position + size)) AS hit
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(passage)) FROM passages)) AS size FROM runs WHERE NOT is_item)
    JOIN passages ON passage = run[1:size] AND len(passage) = size
), found AS (
    SELECT place, count(DISTINCT hit) AS words_hit, list_sort(list_distinct(list(item))) AS items
    FROM hits GROUP BY place
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN found USING (place)
WHERE NOT is_item
