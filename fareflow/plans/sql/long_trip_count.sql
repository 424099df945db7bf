-- Cleaned trips longer than 150 km before the distance filter, and all of them.
SELECT 150.0 AS threshold, count(*) FILTER (WHERE dist_travel_km > 150) AS trips_over, count(*) AS trips
FROM ({{engineered_trips}}) e
