-- uses: stored_columns, null_percents, table_sizes, listable_rules, invalid_values
WITH layouts AS (
    SELECT dataset, list(column_name) AS layout FROM stored_columns GROUP BY dataset
), unlisted AS (
    SELECT rule_id, 100 * coalesce(sum(found.row_count), 0) / greatest(sizes.row_count, 1) AS invalid_percent
    FROM listable_rules JOIN table_sizes AS sizes USING (dataset) LEFT JOIN invalid_values AS found USING (rule_id)
    GROUP BY rule_id, sizes.row_count
), measured AS (
    SELECT rule.*, CASE
        WHEN metric = 'required_columns' AND layout IS NOT NULL THEN len(list_distinct([
            lower(name) FOR name IN coalesce(value_list, []) IF NOT list_contains(layout, lower(name))
        ]))
        WHEN metric = 'missing_percent' THEN null_percent
        ELSE invalid_percent
    END::DOUBLE AS value
    FROM quality_rules AS rule
    LEFT JOIN layouts ON layouts.dataset = lower(rule.dataset)
    LEFT JOIN null_percents AS rates ON rates.dataset = layouts.dataset AND rates.column_name = lower(rule.column_name)
    LEFT JOIN unlisted USING (rule_id)
)
SELECT rule_id, suite, dataset, metric, column_name, value,
       coalesce(CASE comparison
           WHEN '<' THEN value < threshold WHEN '<=' THEN value <= threshold WHEN '=' THEN value = threshold
           WHEN '>=' THEN value >= threshold WHEN '>' THEN value > threshold
       END, false) AS passed
FROM measured
