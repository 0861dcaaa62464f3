-- uses: union_all
SELECT * FROM union_all WHERE COLUMNS(* EXCLUDE total_amount) IS NOT NULL
