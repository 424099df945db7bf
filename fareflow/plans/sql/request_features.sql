-- The sixteen model features of every request row, with the training formulas.
SELECT id, requested_at, pickup_lon AS pickup_longitude, pickup_lat AS pickup_latitude,
  dropoff_lon AS dropoff_longitude, dropoff_lat AS dropoff_latitude, passenger_count,
  CAST(hour(pickup_datetime) AS BIGINT) AS hour, CAST(day(pickup_datetime) AS BIGINT) AS day,
  CAST(month(pickup_datetime) AS BIGINT) AS month, CAST(year(pickup_datetime) AS BIGINT) AS year,
  CAST(isodow(pickup_datetime) AS BIGINT) AS dayofweek,
  2 * 6371.0 * asin(sqrt(pow(sin((radians(dropoff_lat) - radians(pickup_lat)) / 2), 2)
    + cos(radians(pickup_lat)) * cos(radians(dropoff_lat))
    * pow(sin((radians(dropoff_lon) - radians(pickup_lon)) / 2), 2))) AS dist_travel_km,
  (degrees(atan2(sin(radians(dropoff_lon) - radians(pickup_lon)) * cos(radians(dropoff_lat)),
    cos(radians(pickup_lat)) * sin(radians(dropoff_lat))
    - sin(radians(pickup_lat)) * cos(radians(dropoff_lat)) * cos(radians(dropoff_lon) - radians(pickup_lon)))) + 360) % 360 AS bearing,
  2 * 6371.0 * asin(sqrt(pow(sin((radians(pickup_lat) - radians(40.758e0)) / 2), 2)
    + cos(radians(40.758e0)) * cos(radians(pickup_lat))
    * pow(sin((radians(pickup_lon) - radians(-73.9855e0)) / 2), 2))) AS pickup_dist_from_center,
  2 * 6371.0 * asin(sqrt(pow(sin((radians(dropoff_lat) - radians(40.758e0)) / 2), 2)
    + cos(radians(40.758e0)) * cos(radians(dropoff_lat))
    * pow(sin((radians(dropoff_lon) - radians(-73.9855e0)) / 2), 2))) AS dropoff_dist_from_center,
  CAST(CASE WHEN isodow(pickup_datetime) IN (6, 7) THEN 1 ELSE 0 END AS BIGINT) AS is_weekend,
  CAST(CASE WHEN hour(pickup_datetime) BETWEEN 7 AND 9 OR hour(pickup_datetime) BETWEEN 16 AND 19 THEN 1 ELSE 0 END AS BIGINT) AS is_rush_hour
FROM trip_requests
