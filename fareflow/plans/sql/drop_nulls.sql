-- Raw trips with both dropoff coordinates present.
SELECT * FROM ({{raw_trips}}) r WHERE dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL
