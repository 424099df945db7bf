-- Initial bearing of each cleaned trip.
SELECT trip_id, bearing FROM ({{engineered_trips}}) e
