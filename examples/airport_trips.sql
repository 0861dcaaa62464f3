-- Pickups per day at the three airport zones.
SELECT date, pulocationid AS airport, count(*) AS pickups
FROM {{ trips }}
WHERE pulocationid IN (1, 50, 100)
GROUP BY date, pulocationid
