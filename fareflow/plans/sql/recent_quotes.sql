-- The twenty quotes with the largest ids, newest first.
SELECT CAST(row_number() OVER (ORDER BY id DESC) AS BIGINT) AS rank, id, pickup_lat, pickup_lon, dropoff_lat,
  dropoff_lon, pickup_datetime, passenger_count, ride_type, dist_travel_km, is_weekend, is_rush_hour,
  model_name, predicted_fare, created_at
FROM quote_log ORDER BY id DESC LIMIT 20
