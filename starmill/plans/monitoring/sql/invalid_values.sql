-- uses: listable_rules, counted_values
SELECT rule_id, number_value, text_value, row_count
FROM listable_rules JOIN counted_values USING (dataset, column_name)
WHERE NOT list_contains(entries, text_value)
   OR NOT list_contains(
       [entry::DOUBLE FOR entry IN entries IF regexp_full_match(entry, '[+-]?(\d+\.?\d*|\.\d+)')], number_value
   )
