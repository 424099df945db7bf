-- Whole-minute arrival estimate at 24 km/h, 14 km/h in rush hour; halves to even.
SELECT id, requested_at, dist_travel_km, is_rush_hour,
  CASE WHEN dist_travel_km IS NOT NULL THEN CAST(greatest(1,
    round_even(dist_travel_km / CASE WHEN is_rush_hour = 1 THEN 14.0 ELSE 24.0 END * 60.0, 0)) AS BIGINT) END AS eta_minutes
FROM ({{request_features}}) f
