SELECT vendorid AS vendor_id, pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id
FROM bronze_yellow
