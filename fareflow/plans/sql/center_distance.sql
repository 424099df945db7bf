-- Distance of each trip end from the city centre.
SELECT trip_id, pickup_dist_from_center, dropoff_dist_from_center FROM ({{engineered_trips}}) e
