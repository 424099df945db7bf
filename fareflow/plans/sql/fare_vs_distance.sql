-- Every processed trip's distance and fare.
SELECT trip_id, dist_travel_km, fare_amount FROM ({{processed_trips}}) p
