-- Exact zeros per coordinate column of cleaned trips.
SELECT 'pickup_longitude' AS column_name, count(*) FILTER (WHERE pickup_longitude = 0) AS zeros FROM ({{clean_trips}}) c
UNION ALL SELECT 'pickup_latitude', count(*) FILTER (WHERE pickup_latitude = 0) FROM ({{clean_trips}}) c
UNION ALL SELECT 'dropoff_longitude', count(*) FILTER (WHERE dropoff_longitude = 0) FROM ({{clean_trips}}) c
UNION ALL SELECT 'dropoff_latitude', count(*) FILTER (WHERE dropoff_latitude = 0) FROM ({{clean_trips}}) c
