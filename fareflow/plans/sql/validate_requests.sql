-- Passenger and ride-type checks of each request, with the over-capacity warning.
SELECT id, requested_at, ride_type, passenger_count,
  coalesce(passenger_count BETWEEN 1 AND 4, false) AS passengers_ok,
  label IS NOT NULL AS ride_type_ok, capacity,
  coalesce(passenger_count > capacity, false) AS over_capacity
FROM ({{ride_type_lookup_rows}}) l
