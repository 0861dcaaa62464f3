-- uses: fact_taxi_trips
SELECT * FROM fact_taxi_trips
