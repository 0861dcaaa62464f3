-- uses: yellow_by_recency
SELECT * EXCLUDE (recency), 'YELLOW' AS taxi
FROM yellow_by_recency
QUALIFY row_number() OVER (PARTITION BY date ORDER BY recency) <= 3000
