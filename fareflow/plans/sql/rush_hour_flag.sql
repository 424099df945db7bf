-- Hour and rush-hour flag of cleaned trips.
SELECT trip_id, hour, is_rush_hour FROM ({{engineered_trips}}) e
