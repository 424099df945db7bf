-- ISO day of week and weekend flag of cleaned trips.
SELECT trip_id, dayofweek, is_weekend FROM ({{engineered_trips}}) e
