-- Requests flagged when both ends lie in the service area box.
SELECT id, requested_at, pickup_lat, pickup_lon, dropoff_lat, dropoff_lon,
  coalesce(pickup_lat BETWEEN 40.4 AND 41.1 AND pickup_lon BETWEEN -74.5 AND -73.3
       AND dropoff_lat BETWEEN 40.4 AND 41.1 AND dropoff_lon BETWEEN -74.5 AND -73.3, false) AS in_service_area
FROM trip_requests
