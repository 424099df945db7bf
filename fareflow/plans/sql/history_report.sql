-- The recent-trips display table; printf rounds the exact binary value, halves to even.
SELECT id, created_at AS time,
  printf('%.4f', pickup_lat) || ', ' || printf('%.4f', pickup_lon) AS pickup,
  printf('%.4f', dropoff_lat) || ', ' || printf('%.4f', dropoff_lon) AS dropoff,
  CAST(printf('%.2f', dist_travel_km) AS DOUBLE) AS distance_km, passenger_count AS passengers,
  ride_type AS ride, model_name AS model, '$' || printf('%.2f', predicted_fare) AS fare
FROM (SELECT * FROM quote_log ORDER BY id DESC LIMIT 20) r
