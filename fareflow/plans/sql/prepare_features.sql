-- The sixteen features as double and the fare, for complete processed trips.
SELECT trip_id, CAST(pickup_longitude AS DOUBLE) AS pickup_longitude, CAST(pickup_latitude AS DOUBLE) AS pickup_latitude,
  CAST(dropoff_longitude AS DOUBLE) AS dropoff_longitude, CAST(dropoff_latitude AS DOUBLE) AS dropoff_latitude,
  CAST(passenger_count AS DOUBLE) AS passenger_count, CAST(hour AS DOUBLE) AS hour, CAST(day AS DOUBLE) AS day,
  CAST(month AS DOUBLE) AS month, CAST(year AS DOUBLE) AS year, CAST(dayofweek AS DOUBLE) AS dayofweek,
  dist_travel_km, bearing, pickup_dist_from_center, dropoff_dist_from_center,
  CAST(is_weekend AS DOUBLE) AS is_weekend, CAST(is_rush_hour AS DOUBLE) AS is_rush_hour, fare_amount
FROM ({{processed_trips}}) p
WHERE pickup_datetime IS NOT NULL AND fare_amount IS NOT NULL AND dist_travel_km IS NOT NULL AND bearing IS NOT NULL
  AND pickup_dist_from_center IS NOT NULL AND dropoff_dist_from_center IS NOT NULL
