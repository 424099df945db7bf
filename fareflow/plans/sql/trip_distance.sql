-- Haversine length of each cleaned trip.
SELECT trip_id, dist_travel_km FROM ({{engineered_trips}}) e
