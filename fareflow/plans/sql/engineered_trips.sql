-- Cleaned trips with the eleven features, before the distance filter.
SELECT trip_id, fare_amount, ts AS pickup_datetime, pickup_longitude, pickup_latitude,
  dropoff_longitude, dropoff_latitude, passenger_count,
  CAST(hour(ts) AS BIGINT) AS hour, CAST(day(ts) AS BIGINT) AS day,
  CAST(month(ts) AS BIGINT) AS month, CAST(year(ts) AS BIGINT) AS year,
  CAST(isodow(ts) AS BIGINT) AS dayofweek,
  2 * 6371.0 * asin(sqrt(pow(sin((radians(dropoff_latitude) - radians(pickup_latitude)) / 2), 2)
    + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
    * pow(sin((radians(dropoff_longitude) - radians(pickup_longitude)) / 2), 2))) AS dist_travel_km,
  (degrees(atan2(sin(radians(dropoff_longitude) - radians(pickup_longitude)) * cos(radians(dropoff_latitude)),
    cos(radians(pickup_latitude)) * sin(radians(dropoff_latitude))
    - sin(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
      * cos(radians(dropoff_longitude) - radians(pickup_longitude)))) + 360) % 360 AS bearing,
  2 * 6371.0 * asin(sqrt(pow(sin((radians(pickup_latitude) - radians(40.758e0)) / 2), 2)
    + cos(radians(40.758e0)) * cos(radians(pickup_latitude))
    * pow(sin((radians(pickup_longitude) - radians(-73.9855e0)) / 2), 2))) AS pickup_dist_from_center,
  2 * 6371.0 * asin(sqrt(pow(sin((radians(dropoff_latitude) - radians(40.758e0)) / 2), 2)
    + cos(radians(40.758e0)) * cos(radians(dropoff_latitude))
    * pow(sin((radians(dropoff_longitude) - radians(-73.9855e0)) / 2), 2))) AS dropoff_dist_from_center,
  CAST(CASE WHEN isodow(ts) IN (6, 7) THEN 1 ELSE 0 END AS BIGINT) AS is_weekend,
  CAST(CASE WHEN hour(ts) BETWEEN 7 AND 9 OR hour(ts) BETWEEN 16 AND 19 THEN 1 ELSE 0 END AS BIGINT) AS is_rush_hour
FROM ({{parsed_time}}) p
