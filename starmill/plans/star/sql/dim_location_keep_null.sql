-- uses: loaded_rows
-- The list holds the bands of zone ids with their labels; zones 1, 50 and 100 are airports.
WITH bands(low, high, zone_label, borough_label, service_label, affluence_label) AS (
    VALUES (1, 50, 'Downtown Manhattan', 'Manhattan', 'Business', 'High'),
           (51, 100, 'Downtown Manhattan', 'Manhattan', 'Business', 'Medium'),
           (101, 150, 'Brooklyn Residential', 'Brooklyn', 'Residential', 'Medium'),
           (151, 200, 'Brooklyn Residential', 'Brooklyn', 'Residential', 'Low'),
           (201, 250, 'Queens Commercial', 'Queens', 'Commercial', 'Low'),
           (251, 300, 'Bronx Suburban', 'Bronx', 'Other', 'Unknown')
), zones AS (
    SELECT DISTINCT unnest([pulocationid, dolocationid]) AS locationid FROM loaded_rows
)
SELECT locationid, coalesce(zone_label, 'Other Zone') AS zonename, coalesce(borough_label, 'Unknown') AS borough,
       if(locationid IN (1, 50, 100), 'Airport', coalesce(service_label, 'Other')) AS servicezone,
       coalesce(affluence_label, 'Unknown') AS affluencerating
FROM zones LEFT JOIN bands ON locationid BETWEEN low AND high
