-- uses: stored_columns
-- The valid-values rules whose table and column exist and hold numbers or text.
SELECT rule_id, known.dataset, known.column_name, coalesce(value_list, []) AS entries
FROM quality_rules AS rule
JOIN stored_columns AS known ON known.dataset = lower(rule.dataset) AND known.column_name = lower(rule.column_name)
WHERE metric = 'invalid_percent' AND column_type IN ('int', 'bigint', 'double', 'string')
