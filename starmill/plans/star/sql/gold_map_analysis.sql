-- uses: gold_map_analysis_matched, dim_taxi
SELECT * REPLACE (unnest((SELECT list(taxi) FROM dim_taxi)) AS taxi) FROM gold_map_analysis_matched
