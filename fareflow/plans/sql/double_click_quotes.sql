-- Log rows repeating the previous id's quote values within two seconds.
SELECT b.id, a.id AS previous_id, (epoch_us(b.created_at) - epoch_us(a.created_at)) / 1e6 AS seconds_apart
FROM quote_log a JOIN quote_log b ON b.id = a.id + 1
WHERE a.pickup_lat IS NOT DISTINCT FROM b.pickup_lat AND a.pickup_lon IS NOT DISTINCT FROM b.pickup_lon
  AND a.dropoff_lat IS NOT DISTINCT FROM b.dropoff_lat AND a.dropoff_lon IS NOT DISTINCT FROM b.dropoff_lon
  AND a.pickup_datetime IS NOT DISTINCT FROM b.pickup_datetime AND a.passenger_count IS NOT DISTINCT FROM b.passenger_count
  AND a.ride_type IS NOT DISTINCT FROM b.ride_type AND a.dist_travel_km IS NOT DISTINCT FROM b.dist_travel_km
  AND a.is_weekend IS NOT DISTINCT FROM b.is_weekend AND a.is_rush_hour IS NOT DISTINCT FROM b.is_rush_hour
  AND a.model_name IS NOT DISTINCT FROM b.model_name AND a.predicted_fare IS NOT DISTINCT FROM b.predicted_fare
  AND (epoch_us(b.created_at) - epoch_us(a.created_at)) / 1e6 BETWEEN 0 AND 2
