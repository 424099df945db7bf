-- Older recipe: every raw row passing the filters (no de-duplication), fewer features, distance filter.
SELECT r.row_no, e.fare_amount, e.pickup_datetime, e.pickup_longitude, e.pickup_latitude, e.dropoff_longitude,
  e.dropoff_latitude, e.passenger_count, e.hour, e.day, e.month, e.year, e.dayofweek, e.dist_travel_km,
  e.is_weekend = 1 AS is_weekend, e.is_rush_hour = 1 AS is_rush_hour
FROM ({{raw_trips}}) r
JOIN ({{drop_duplicates}}) d
  ON r.fare_amount IS NOT DISTINCT FROM d.fare_amount
 AND r.pickup_datetime IS NOT DISTINCT FROM d.pickup_datetime
 AND r.pickup_longitude IS NOT DISTINCT FROM d.pickup_longitude
 AND r.pickup_latitude IS NOT DISTINCT FROM d.pickup_latitude
 AND r.dropoff_longitude IS NOT DISTINCT FROM d.dropoff_longitude
 AND r.dropoff_latitude IS NOT DISTINCT FROM d.dropoff_latitude
 AND r.passenger_count IS NOT DISTINCT FROM d.passenger_count
JOIN ({{engineered_trips}}) e ON e.trip_id = d.trip_id
WHERE e.dist_travel_km BETWEEN 0.01 AND 150
