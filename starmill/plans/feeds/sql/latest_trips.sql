-- uses: yellow_by_recency
SELECT * EXCLUDE (recency) FROM yellow_by_recency WHERE recency <= 300000
