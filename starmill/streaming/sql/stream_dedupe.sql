SELECT DISTINCT * FROM synced_trips
