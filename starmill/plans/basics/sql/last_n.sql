-- uses: union_all
SELECT *
FROM union_all
WHERE tpep_pickup_datetime IS NOT NULL
ORDER BY tpep_pickup_datetime DESC, union_all
LIMIT 300000
