-- Pairwise-complete Pearson matrix of the numeric processed columns (all but trip_id).
WITH p AS ({{processed_trips}})
SELECT col_a, col_b, r FROM (
  SELECT 0 AS ia, 0 AS ib, 'fare_amount' AS col_a, 'fare_amount' AS col_b, CASE WHEN regr_sxx(fare_amount, fare_amount) > 0 THEN 1.0 END AS r FROM p
  UNION ALL SELECT 0 AS ia, 1 AS ib, 'fare_amount' AS col_a, 'pickup_longitude' AS col_b, CASE WHEN count(fare_amount + pickup_longitude) >= 2 AND regr_sxx(fare_amount, pickup_longitude) > 0 AND regr_syy(fare_amount, pickup_longitude) > 0 THEN regr_sxy(fare_amount, pickup_longitude) / sqrt(regr_sxx(fare_amount, pickup_longitude) * regr_syy(fare_amount, pickup_longitude)) END AS r FROM p
  UNION ALL SELECT 0 AS ia, 2 AS ib, 'fare_amount' AS col_a, 'pickup_latitude' AS col_b, CASE WHEN count(fare_amount + pickup_latitude) >= 2 AND regr_sxx(fare_amount, pickup_latitude) > 0 AND regr_syy(fare_amount, pickup_latitude) > 0 THEN regr_sxy(fare_amount, pickup_latitude) / sqrt(regr_sxx(fare_amount, pickup_latitude) * regr_syy(fare_amount, pickup_latitude)) END AS r FROM p
  UNION ALL SELECT 0 AS ia, 3 AS ib, 'fare_amount' AS col_a, 'dropoff_longitude' AS col_b, CASE WHEN count(fare_amount + dropoff_longitude) >= 2 AND regr_sxx(fare_amount, dropoff_longitude) > 0 AND regr_syy(fare_amount, dropoff_longitude) > 0 THEN regr_sxy(fare_amount, dropoff_longitude) / sqrt(regr_sxx(fare_amount, dropoff_longitude) * regr_syy(fare_amount, dropoff_longitude)) END AS r FROM p
  UNION ALL SELECT 0 AS ia, 4 AS ib, 'fare_amount' AS col_a, 'dropoff_latitude' AS col_b, CASE WHEN count(fare_amount + dropoff_latitude) >= 2 AND regr_sxx(fare_amount, dropoff_latitude) > 0 AND regr_syy(fare_amount, dropoff_latitude) > 0 THEN regr_sxy(fare_amount, dropoff_latitude) / sqrt(regr_sxx(fare_amount, dropoff_latitude) * regr_syy(fare_amount, dropoff_latitude)) END AS r FROM p
  UNION ALL SELECT 0 AS ia, 5 AS ib, 'fare_amount' AS col_a, 'passenger_count' AS col_b, CASE WHEN count(fare_amount + passenger_count) >= 2 AND regr_sxx(fare_amount, passenger_count) > 0 AND regr_syy(fare_amount, passenger_count) > 0 THEN regr_sxy(fare_amount, passenger_count) / sqrt(regr_sxx(fare_amount, passenger_count) * regr_syy(fare_amount, passenger_count)) END AS r FROM p
  UNION ALL SELECT 0 AS ia, 6 AS ib, 'fare_amount' AS col_a, 'hour' AS col_b, CASE WHEN count(fare_amount + hour) >= 2 AND regr_sxx(fare_amount, hour) > 0 AND regr_syy(fare_amount, hour) > 0 THEN regr_sxy(fare_amount, hour) / sqrt(regr_sxx(fare_amount, hour) * regr_syy(fare_amount, hour)) END AS r FROM p
  UNION ALL SELECT 0 AS ia, 7 AS ib, 'fare_amount' AS col_a, 'day' AS col_b, CASE WHEN count(fare_amount + day) >= 2 AND regr_sxx(fare_amount, day) > 0 AND regr_syy(fare_amount, day) > 0 THEN regr_sxy(fare_amount, day) / sqrt(regr_sxx(fare_amount, day) * regr_syy(fare_amount, day)) END AS r FROM p
  UNION ALL SELECT 0 AS ia, 8 AS ib, 'fare_amount' AS col_a, 'month' AS col_b, CASE WHEN count(fare_amount + month) >= 2 AND regr_sxx(fare_amount, month) > 0 AND regr_syy(fare_amount, month) > 0 THEN regr_sxy(fare_amount, month) / sqrt(regr_sxx(fare_amount, month) * regr_syy(fare_amount, month)) END AS r FROM p
  UNION ALL SELECT 0 AS ia, 9 AS ib, 'fare_amount' AS col_a, 'year' AS col_b, CASE WHEN count(fare_amount + year) >= 2 AND regr_sxx(fare_amount, year) > 0 AND regr_syy(fare_amount, year) > 0 THEN regr_sxy(fare_amount, year) / sqrt(regr_sxx(fare_amount, year) * regr_syy(fare_amount, year)) END AS r FROM p
  UNION ALL SELECT 0 AS ia, 10 AS ib, 'fare_amount' AS col_a, 'dayofweek' AS col_b, CASE WHEN count(fare_amount + dayofweek) >= 2 AND regr_sxx(fare_amount, dayofweek) > 0 AND regr_syy(fare_amount, dayofweek) > 0 THEN regr_sxy(fare_amount, dayofweek) / sqrt(regr_sxx(fare_amount, dayofweek) * regr_syy(fare_amount, dayofweek)) END AS r FROM p
  UNION ALL SELECT 0 AS ia, 11 AS ib, 'fare_amount' AS col_a, 'dist_travel_km' AS col_b, CASE WHEN count(fare_amount + dist_travel_km) >= 2 AND regr_sxx(fare_amount, dist_travel_km) > 0 AND regr_syy(fare_amount, dist_travel_km) > 0 THEN regr_sxy(fare_amount, dist_travel_km) / sqrt(regr_sxx(fare_amount, dist_travel_km) * regr_syy(fare_amount, dist_travel_km)) END AS r FROM p
  UNION ALL SELECT 0 AS ia, 12 AS ib, 'fare_amount' AS col_a, 'bearing' AS col_b, CASE WHEN count(fare_amount + bearing) >= 2 AND regr_sxx(fare_amount, bearing) > 0 AND regr_syy(fare_amount, bearing) > 0 THEN regr_sxy(fare_amount, bearing) / sqrt(regr_sxx(fare_amount, bearing) * regr_syy(fare_amount, bearing)) END AS r FROM p
  UNION ALL SELECT 0 AS ia, 13 AS ib, 'fare_amount' AS col_a, 'pickup_dist_from_center' AS col_b, CASE WHEN count(fare_amount + pickup_dist_from_center) >= 2 AND regr_sxx(fare_amount, pickup_dist_from_center) > 0 AND regr_syy(fare_amount, pickup_dist_from_center) > 0 THEN regr_sxy(fare_amount, pickup_dist_from_center) / sqrt(regr_sxx(fare_amount, pickup_dist_from_center) * regr_syy(fare_amount, pickup_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 0 AS ia, 14 AS ib, 'fare_amount' AS col_a, 'dropoff_dist_from_center' AS col_b, CASE WHEN count(fare_amount + dropoff_dist_from_center) >= 2 AND regr_sxx(fare_amount, dropoff_dist_from_center) > 0 AND regr_syy(fare_amount, dropoff_dist_from_center) > 0 THEN regr_sxy(fare_amount, dropoff_dist_from_center) / sqrt(regr_sxx(fare_amount, dropoff_dist_from_center) * regr_syy(fare_amount, dropoff_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 0 AS ia, 15 AS ib, 'fare_amount' AS col_a, 'is_weekend' AS col_b, CASE WHEN count(fare_amount + is_weekend) >= 2 AND regr_sxx(fare_amount, is_weekend) > 0 AND regr_syy(fare_amount, is_weekend) > 0 THEN regr_sxy(fare_amount, is_weekend) / sqrt(regr_sxx(fare_amount, is_weekend) * regr_syy(fare_amount, is_weekend)) END AS r FROM p
  UNION ALL SELECT 0 AS ia, 16 AS ib, 'fare_amount' AS col_a, 'is_rush_hour' AS col_b, CASE WHEN count(fare_amount + is_rush_hour) >= 2 AND regr_sxx(fare_amount, is_rush_hour) > 0 AND regr_syy(fare_amount, is_rush_hour) > 0 THEN regr_sxy(fare_amount, is_rush_hour) / sqrt(regr_sxx(fare_amount, is_rush_hour) * regr_syy(fare_amount, is_rush_hour)) END AS r FROM p
  UNION ALL SELECT 1 AS ia, 0 AS ib, 'pickup_longitude' AS col_a, 'fare_amount' AS col_b, CASE WHEN count(pickup_longitude + fare_amount) >= 2 AND regr_sxx(pickup_longitude, fare_amount) > 0 AND regr_syy(pickup_longitude, fare_amount) > 0 THEN regr_sxy(pickup_longitude, fare_amount) / sqrt(regr_sxx(pickup_longitude, fare_amount) * regr_syy(pickup_longitude, fare_amount)) END AS r FROM p
  UNION ALL SELECT 1 AS ia, 1 AS ib, 'pickup_longitude' AS col_a, 'pickup_longitude' AS col_b, CASE WHEN regr_sxx(pickup_longitude, pickup_longitude) > 0 THEN 1.0 END AS r FROM p
  UNION ALL SELECT 1 AS ia, 2 AS ib, 'pickup_longitude' AS col_a, 'pickup_latitude' AS col_b, CASE WHEN count(pickup_longitude + pickup_latitude) >= 2 AND regr_sxx(pickup_longitude, pickup_latitude) > 0 AND regr_syy(pickup_longitude, pickup_latitude) > 0 THEN regr_sxy(pickup_longitude, pickup_latitude) / sqrt(regr_sxx(pickup_longitude, pickup_latitude) * regr_syy(pickup_longitude, pickup_latitude)) END AS r FROM p
  UNION ALL SELECT 1 AS ia, 3 AS ib, 'pickup_longitude' AS col_a, 'dropoff_longitude' AS col_b, CASE WHEN count(pickup_longitude + dropoff_longitude) >= 2 AND regr_sxx(pickup_longitude, dropoff_longitude) > 0 AND regr_syy(pickup_longitude, dropoff_longitude) > 0 THEN regr_sxy(pickup_longitude, dropoff_longitude) / sqrt(regr_sxx(pickup_longitude, dropoff_longitude) * regr_syy(pickup_longitude, dropoff_longitude)) END AS r FROM p
  UNION ALL SELECT 1 AS ia, 4 AS ib, 'pickup_longitude' AS col_a, 'dropoff_latitude' AS col_b, CASE WHEN count(pickup_longitude + dropoff_latitude) >= 2 AND regr_sxx(pickup_longitude, dropoff_latitude) > 0 AND regr_syy(pickup_longitude, dropoff_latitude) > 0 THEN regr_sxy(pickup_longitude, dropoff_latitude) / sqrt(regr_sxx(pickup_longitude, dropoff_latitude) * regr_syy(pickup_longitude, dropoff_latitude)) END AS r FROM p
  UNION ALL SELECT 1 AS ia, 5 AS ib, 'pickup_longitude' AS col_a, 'passenger_count' AS col_b, CASE WHEN count(pickup_longitude + passenger_count) >= 2 AND regr_sxx(pickup_longitude, passenger_count) > 0 AND regr_syy(pickup_longitude, passenger_count) > 0 THEN regr_sxy(pickup_longitude, passenger_count) / sqrt(regr_sxx(pickup_longitude, passenger_count) * regr_syy(pickup_longitude, passenger_count)) END AS r FROM p
  UNION ALL SELECT 1 AS ia, 6 AS ib, 'pickup_longitude' AS col_a, 'hour' AS col_b, CASE WHEN count(pickup_longitude + hour) >= 2 AND regr_sxx(pickup_longitude, hour) > 0 AND regr_syy(pickup_longitude, hour) > 0 THEN regr_sxy(pickup_longitude, hour) / sqrt(regr_sxx(pickup_longitude, hour) * regr_syy(pickup_longitude, hour)) END AS r FROM p
  UNION ALL SELECT 1 AS ia, 7 AS ib, 'pickup_longitude' AS col_a, 'day' AS col_b, CASE WHEN count(pickup_longitude + day) >= 2 AND regr_sxx(pickup_longitude, day) > 0 AND regr_syy(pickup_longitude, day) > 0 THEN regr_sxy(pickup_longitude, day) / sqrt(regr_sxx(pickup_longitude, day) * regr_syy(pickup_longitude, day)) END AS r FROM p
  UNION ALL SELECT 1 AS ia, 8 AS ib, 'pickup_longitude' AS col_a, 'month' AS col_b, CASE WHEN count(pickup_longitude + month) >= 2 AND regr_sxx(pickup_longitude, month) > 0 AND regr_syy(pickup_longitude, month) > 0 THEN regr_sxy(pickup_longitude, month) / sqrt(regr_sxx(pickup_longitude, month) * regr_syy(pickup_longitude, month)) END AS r FROM p
  UNION ALL SELECT 1 AS ia, 9 AS ib, 'pickup_longitude' AS col_a, 'year' AS col_b, CASE WHEN count(pickup_longitude + year) >= 2 AND regr_sxx(pickup_longitude, year) > 0 AND regr_syy(pickup_longitude, year) > 0 THEN regr_sxy(pickup_longitude, year) / sqrt(regr_sxx(pickup_longitude, year) * regr_syy(pickup_longitude, year)) END AS r FROM p
  UNION ALL SELECT 1 AS ia, 10 AS ib, 'pickup_longitude' AS col_a, 'dayofweek' AS col_b, CASE WHEN count(pickup_longitude + dayofweek) >= 2 AND regr_sxx(pickup_longitude, dayofweek) > 0 AND regr_syy(pickup_longitude, dayofweek) > 0 THEN regr_sxy(pickup_longitude, dayofweek) / sqrt(regr_sxx(pickup_longitude, dayofweek) * regr_syy(pickup_longitude, dayofweek)) END AS r FROM p
  UNION ALL SELECT 1 AS ia, 11 AS ib, 'pickup_longitude' AS col_a, 'dist_travel_km' AS col_b, CASE WHEN count(pickup_longitude + dist_travel_km) >= 2 AND regr_sxx(pickup_longitude, dist_travel_km) > 0 AND regr_syy(pickup_longitude, dist_travel_km) > 0 THEN regr_sxy(pickup_longitude, dist_travel_km) / sqrt(regr_sxx(pickup_longitude, dist_travel_km) * regr_syy(pickup_longitude, dist_travel_km)) END AS r FROM p
  UNION ALL SELECT 1 AS ia, 12 AS ib, 'pickup_longitude' AS col_a, 'bearing' AS col_b, CASE WHEN count(pickup_longitude + bearing) >= 2 AND regr_sxx(pickup_longitude, bearing) > 0 AND regr_syy(pickup_longitude, bearing) > 0 THEN regr_sxy(pickup_longitude, bearing) / sqrt(regr_sxx(pickup_longitude, bearing) * regr_syy(pickup_longitude, bearing)) END AS r FROM p
  UNION ALL SELECT 1 AS ia, 13 AS ib, 'pickup_longitude' AS col_a, 'pickup_dist_from_center' AS col_b, CASE WHEN count(pickup_longitude + pickup_dist_from_center) >= 2 AND regr_sxx(pickup_longitude, pickup_dist_from_center) > 0 AND regr_syy(pickup_longitude, pickup_dist_from_center) > 0 THEN regr_sxy(pickup_longitude, pickup_dist_from_center) / sqrt(regr_sxx(pickup_longitude, pickup_dist_from_center) * regr_syy(pickup_longitude, pickup_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 1 AS ia, 14 AS ib, 'pickup_longitude' AS col_a, 'dropoff_dist_from_center' AS col_b, CASE WHEN count(pickup_longitude + dropoff_dist_from_center) >= 2 AND regr_sxx(pickup_longitude, dropoff_dist_from_center) > 0 AND regr_syy(pickup_longitude, dropoff_dist_from_center) > 0 THEN regr_sxy(pickup_longitude, dropoff_dist_from_center) / sqrt(regr_sxx(pickup_longitude, dropoff_dist_from_center) * regr_syy(pickup_longitude, dropoff_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 1 AS ia, 15 AS ib, 'pickup_longitude' AS col_a, 'is_weekend' AS col_b, CASE WHEN count(pickup_longitude + is_weekend) >= 2 AND regr_sxx(pickup_longitude, is_weekend) > 0 AND regr_syy(pickup_longitude, is_weekend) > 0 THEN regr_sxy(pickup_longitude, is_weekend) / sqrt(regr_sxx(pickup_longitude, is_weekend) * regr_syy(pickup_longitude, is_weekend)) END AS r FROM p
  UNION ALL SELECT 1 AS ia, 16 AS ib, 'pickup_longitude' AS col_a, 'is_rush_hour' AS col_b, CASE WHEN count(pickup_longitude + is_rush_hour) >= 2 AND regr_sxx(pickup_longitude, is_rush_hour) > 0 AND regr_syy(pickup_longitude, is_rush_hour) > 0 THEN regr_sxy(pickup_longitude, is_rush_hour) / sqrt(regr_sxx(pickup_longitude, is_rush_hour) * regr_syy(pickup_longitude, is_rush_hour)) END AS r FROM p
  UNION ALL SELECT 2 AS ia, 0 AS ib, 'pickup_latitude' AS col_a, 'fare_amount' AS col_b, CASE WHEN count(pickup_latitude + fare_amount) >= 2 AND regr_sxx(pickup_latitude, fare_amount) > 0 AND regr_syy(pickup_latitude, fare_amount) > 0 THEN regr_sxy(pickup_latitude, fare_amount) / sqrt(regr_sxx(pickup_latitude, fare_amount) * regr_syy(pickup_latitude, fare_amount)) END AS r FROM p
  UNION ALL SELECT 2 AS ia, 1 AS ib, 'pickup_latitude' AS col_a, 'pickup_longitude' AS col_b, CASE WHEN count(pickup_latitude + pickup_longitude) >= 2 AND regr_sxx(pickup_latitude, pickup_longitude) > 0 AND regr_syy(pickup_latitude, pickup_longitude) > 0 THEN regr_sxy(pickup_latitude, pickup_longitude) / sqrt(regr_sxx(pickup_latitude, pickup_longitude) * regr_syy(pickup_latitude, pickup_longitude)) END AS r FROM p
  UNION ALL SELECT 2 AS ia, 2 AS ib, 'pickup_latitude' AS col_a, 'pickup_latitude' AS col_b, CASE WHEN regr_sxx(pickup_latitude, pickup_latitude) > 0 THEN 1.0 END AS r FROM p
  UNION ALL SELECT 2 AS ia, 3 AS ib, 'pickup_latitude' AS col_a, 'dropoff_longitude' AS col_b, CASE WHEN count(pickup_latitude + dropoff_longitude) >= 2 AND regr_sxx(pickup_latitude, dropoff_longitude) > 0 AND regr_syy(pickup_latitude, dropoff_longitude) > 0 THEN regr_sxy(pickup_latitude, dropoff_longitude) / sqrt(regr_sxx(pickup_latitude, dropoff_longitude) * regr_syy(pickup_latitude, dropoff_longitude)) END AS r FROM p
  UNION ALL SELECT 2 AS ia, 4 AS ib, 'pickup_latitude' AS col_a, 'dropoff_latitude' AS col_b, CASE WHEN count(pickup_latitude + dropoff_latitude) >= 2 AND regr_sxx(pickup_latitude, dropoff_latitude) > 0 AND regr_syy(pickup_latitude, dropoff_latitude) > 0 THEN regr_sxy(pickup_latitude, dropoff_latitude) / sqrt(regr_sxx(pickup_latitude, dropoff_latitude) * regr_syy(pickup_latitude, dropoff_latitude)) END AS r FROM p
  UNION ALL SELECT 2 AS ia, 5 AS ib, 'pickup_latitude' AS col_a, 'passenger_count' AS col_b, CASE WHEN count(pickup_latitude + passenger_count) >= 2 AND regr_sxx(pickup_latitude, passenger_count) > 0 AND regr_syy(pickup_latitude, passenger_count) > 0 THEN regr_sxy(pickup_latitude, passenger_count) / sqrt(regr_sxx(pickup_latitude, passenger_count) * regr_syy(pickup_latitude, passenger_count)) END AS r FROM p
  UNION ALL SELECT 2 AS ia, 6 AS ib, 'pickup_latitude' AS col_a, 'hour' AS col_b, CASE WHEN count(pickup_latitude + hour) >= 2 AND regr_sxx(pickup_latitude, hour) > 0 AND regr_syy(pickup_latitude, hour) > 0 THEN regr_sxy(pickup_latitude, hour) / sqrt(regr_sxx(pickup_latitude, hour) * regr_syy(pickup_latitude, hour)) END AS r FROM p
  UNION ALL SELECT 2 AS ia, 7 AS ib, 'pickup_latitude' AS col_a, 'day' AS col_b, CASE WHEN count(pickup_latitude + day) >= 2 AND regr_sxx(pickup_latitude, day) > 0 AND regr_syy(pickup_latitude, day) > 0 THEN regr_sxy(pickup_latitude, day) / sqrt(regr_sxx(pickup_latitude, day) * regr_syy(pickup_latitude, day)) END AS r FROM p
  UNION ALL SELECT 2 AS ia, 8 AS ib, 'pickup_latitude' AS col_a, 'month' AS col_b, CASE WHEN count(pickup_latitude + month) >= 2 AND regr_sxx(pickup_latitude, month) > 0 AND regr_syy(pickup_latitude, month) > 0 THEN regr_sxy(pickup_latitude, month) / sqrt(regr_sxx(pickup_latitude, month) * regr_syy(pickup_latitude, month)) END AS r FROM p
  UNION ALL SELECT 2 AS ia, 9 AS ib, 'pickup_latitude' AS col_a, 'year' AS col_b, CASE WHEN count(pickup_latitude + year) >= 2 AND regr_sxx(pickup_latitude, year) > 0 AND regr_syy(pickup_latitude, year) > 0 THEN regr_sxy(pickup_latitude, year) / sqrt(regr_sxx(pickup_latitude, year) * regr_syy(pickup_latitude, year)) END AS r FROM p
  UNION ALL SELECT 2 AS ia, 10 AS ib, 'pickup_latitude' AS col_a, 'dayofweek' AS col_b, CASE WHEN count(pickup_latitude + dayofweek) >= 2 AND regr_sxx(pickup_latitude, dayofweek) > 0 AND regr_syy(pickup_latitude, dayofweek) > 0 THEN regr_sxy(pickup_latitude, dayofweek) / sqrt(regr_sxx(pickup_latitude, dayofweek) * regr_syy(pickup_latitude, dayofweek)) END AS r FROM p
  UNION ALL SELECT 2 AS ia, 11 AS ib, 'pickup_latitude' AS col_a, 'dist_travel_km' AS col_b, CASE WHEN count(pickup_latitude + dist_travel_km) >= 2 AND regr_sxx(pickup_latitude, dist_travel_km) > 0 AND regr_syy(pickup_latitude, dist_travel_km) > 0 THEN regr_sxy(pickup_latitude, dist_travel_km) / sqrt(regr_sxx(pickup_latitude, dist_travel_km) * regr_syy(pickup_latitude, dist_travel_km)) END AS r FROM p
  UNION ALL SELECT 2 AS ia, 12 AS ib, 'pickup_latitude' AS col_a, 'bearing' AS col_b, CASE WHEN count(pickup_latitude + bearing) >= 2 AND regr_sxx(pickup_latitude, bearing) > 0 AND regr_syy(pickup_latitude, bearing) > 0 THEN regr_sxy(pickup_latitude, bearing) / sqrt(regr_sxx(pickup_latitude, bearing) * regr_syy(pickup_latitude, bearing)) END AS r FROM p
  UNION ALL SELECT 2 AS ia, 13 AS ib, 'pickup_latitude' AS col_a, 'pickup_dist_from_center' AS col_b, CASE WHEN count(pickup_latitude + pickup_dist_from_center) >= 2 AND regr_sxx(pickup_latitude, pickup_dist_from_center) > 0 AND regr_syy(pickup_latitude, pickup_dist_from_center) > 0 THEN regr_sxy(pickup_latitude, pickup_dist_from_center) / sqrt(regr_sxx(pickup_latitude, pickup_dist_from_center) * regr_syy(pickup_latitude, pickup_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 2 AS ia, 14 AS ib, 'pickup_latitude' AS col_a, 'dropoff_dist_from_center' AS col_b, CASE WHEN count(pickup_latitude + dropoff_dist_from_center) >= 2 AND regr_sxx(pickup_latitude, dropoff_dist_from_center) > 0 AND regr_syy(pickup_latitude, dropoff_dist_from_center) > 0 THEN regr_sxy(pickup_latitude, dropoff_dist_from_center) / sqrt(regr_sxx(pickup_latitude, dropoff_dist_from_center) * regr_syy(pickup_latitude, dropoff_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 2 AS ia, 15 AS ib, 'pickup_latitude' AS col_a, 'is_weekend' AS col_b, CASE WHEN count(pickup_latitude + is_weekend) >= 2 AND regr_sxx(pickup_latitude, is_weekend) > 0 AND regr_syy(pickup_latitude, is_weekend) > 0 THEN regr_sxy(pickup_latitude, is_weekend) / sqrt(regr_sxx(pickup_latitude, is_weekend) * regr_syy(pickup_latitude, is_weekend)) END AS r FROM p
  UNION ALL SELECT 2 AS ia, 16 AS ib, 'pickup_latitude' AS col_a, 'is_rush_hour' AS col_b, CASE WHEN count(pickup_latitude + is_rush_hour) >= 2 AND regr_sxx(pickup_latitude, is_rush_hour) > 0 AND regr_syy(pickup_latitude, is_rush_hour) > 0 THEN regr_sxy(pickup_latitude, is_rush_hour) / sqrt(regr_sxx(pickup_latitude, is_rush_hour) * regr_syy(pickup_latitude, is_rush_hour)) END AS r FROM p
  UNION ALL SELECT 3 AS ia, 0 AS ib, 'dropoff_longitude' AS col_a, 'fare_amount' AS col_b, CASE WHEN count(dropoff_longitude + fare_amount) >= 2 AND regr_sxx(dropoff_longitude, fare_amount) > 0 AND regr_syy(dropoff_longitude, fare_amount) > 0 THEN regr_sxy(dropoff_longitude, fare_amount) / sqrt(regr_sxx(dropoff_longitude, fare_amount) * regr_syy(dropoff_longitude, fare_amount)) END AS r FROM p
  UNION ALL SELECT 3 AS ia, 1 AS ib, 'dropoff_longitude' AS col_a, 'pickup_longitude' AS col_b, CASE WHEN count(dropoff_longitude + pickup_longitude) >= 2 AND regr_sxx(dropoff_longitude, pickup_longitude) > 0 AND regr_syy(dropoff_longitude, pickup_longitude) > 0 THEN regr_sxy(dropoff_longitude, pickup_longitude) / sqrt(regr_sxx(dropoff_longitude, pickup_longitude) * regr_syy(dropoff_longitude, pickup_longitude)) END AS r FROM p
  UNION ALL SELECT 3 AS ia, 2 AS ib, 'dropoff_longitude' AS col_a, 'pickup_latitude' AS col_b, CASE WHEN count(dropoff_longitude + pickup_latitude) >= 2 AND regr_sxx(dropoff_longitude, pickup_latitude) > 0 AND regr_syy(dropoff_longitude, pickup_latitude) > 0 THEN regr_sxy(dropoff_longitude, pickup_latitude) / sqrt(regr_sxx(dropoff_longitude, pickup_latitude) * regr_syy(dropoff_longitude, pickup_latitude)) END AS r FROM p
  UNION ALL SELECT 3 AS ia, 3 AS ib, 'dropoff_longitude' AS col_a, 'dropoff_longitude' AS col_b, CASE WHEN regr_sxx(dropoff_longitude, dropoff_longitude) > 0 THEN 1.0 END AS r FROM p
  UNION ALL SELECT 3 AS ia, 4 AS ib, 'dropoff_longitude' AS col_a, 'dropoff_latitude' AS col_b, CASE WHEN count(dropoff_longitude + dropoff_latitude) >= 2 AND regr_sxx(dropoff_longitude, dropoff_latitude) > 0 AND regr_syy(dropoff_longitude, dropoff_latitude) > 0 THEN regr_sxy(dropoff_longitude, dropoff_latitude) / sqrt(regr_sxx(dropoff_longitude, dropoff_latitude) * regr_syy(dropoff_longitude, dropoff_latitude)) END AS r FROM p
  UNION ALL SELECT 3 AS ia, 5 AS ib, 'dropoff_longitude' AS col_a, 'passenger_count' AS col_b, CASE WHEN count(dropoff_longitude + passenger_count) >= 2 AND regr_sxx(dropoff_longitude, passenger_count) > 0 AND regr_syy(dropoff_longitude, passenger_count) > 0 THEN regr_sxy(dropoff_longitude, passenger_count) / sqrt(regr_sxx(dropoff_longitude, passenger_count) * regr_syy(dropoff_longitude, passenger_count)) END AS r FROM p
  UNION ALL SELECT 3 AS ia, 6 AS ib, 'dropoff_longitude' AS col_a, 'hour' AS col_b, CASE WHEN count(dropoff_longitude + hour) >= 2 AND regr_sxx(dropoff_longitude, hour) > 0 AND regr_syy(dropoff_longitude, hour) > 0 THEN regr_sxy(dropoff_longitude, hour) / sqrt(regr_sxx(dropoff_longitude, hour) * regr_syy(dropoff_longitude, hour)) END AS r FROM p
  UNION ALL SELECT 3 AS ia, 7 AS ib, 'dropoff_longitude' AS col_a, 'day' AS col_b, CASE WHEN count(dropoff_longitude + day) >= 2 AND regr_sxx(dropoff_longitude, day) > 0 AND regr_syy(dropoff_longitude, day) > 0 THEN regr_sxy(dropoff_longitude, day) / sqrt(regr_sxx(dropoff_longitude, day) * regr_syy(dropoff_longitude, day)) END AS r FROM p
  UNION ALL SELECT 3 AS ia, 8 AS ib, 'dropoff_longitude' AS col_a, 'month' AS col_b, CASE WHEN count(dropoff_longitude + month) >= 2 AND regr_sxx(dropoff_longitude, month) > 0 AND regr_syy(dropoff_longitude, month) > 0 THEN regr_sxy(dropoff_longitude, month) / sqrt(regr_sxx(dropoff_longitude, month) * regr_syy(dropoff_longitude, month)) END AS r FROM p
  UNION ALL SELECT 3 AS ia, 9 AS ib, 'dropoff_longitude' AS col_a, 'year' AS col_b, CASE WHEN count(dropoff_longitude + year) >= 2 AND regr_sxx(dropoff_longitude, year) > 0 AND regr_syy(dropoff_longitude, year) > 0 THEN regr_sxy(dropoff_longitude, year) / sqrt(regr_sxx(dropoff_longitude, year) * regr_syy(dropoff_longitude, year)) END AS r FROM p
  UNION ALL SELECT 3 AS ia, 10 AS ib, 'dropoff_longitude' AS col_a, 'dayofweek' AS col_b, CASE WHEN count(dropoff_longitude + dayofweek) >= 2 AND regr_sxx(dropoff_longitude, dayofweek) > 0 AND regr_syy(dropoff_longitude, dayofweek) > 0 THEN regr_sxy(dropoff_longitude, dayofweek) / sqrt(regr_sxx(dropoff_longitude, dayofweek) * regr_syy(dropoff_longitude, dayofweek)) END AS r FROM p
  UNION ALL SELECT 3 AS ia, 11 AS ib, 'dropoff_longitude' AS col_a, 'dist_travel_km' AS col_b, CASE WHEN count(dropoff_longitude + dist_travel_km) >= 2 AND regr_sxx(dropoff_longitude, dist_travel_km) > 0 AND regr_syy(dropoff_longitude, dist_travel_km) > 0 THEN regr_sxy(dropoff_longitude, dist_travel_km) / sqrt(regr_sxx(dropoff_longitude, dist_travel_km) * regr_syy(dropoff_longitude, dist_travel_km)) END AS r FROM p
  UNION ALL SELECT 3 AS ia, 12 AS ib, 'dropoff_longitude' AS col_a, 'bearing' AS col_b, CASE WHEN count(dropoff_longitude + bearing) >= 2 AND regr_sxx(dropoff_longitude, bearing) > 0 AND regr_syy(dropoff_longitude, bearing) > 0 THEN regr_sxy(dropoff_longitude, bearing) / sqrt(regr_sxx(dropoff_longitude, bearing) * regr_syy(dropoff_longitude, bearing)) END AS r FROM p
  UNION ALL SELECT 3 AS ia, 13 AS ib, 'dropoff_longitude' AS col_a, 'pickup_dist_from_center' AS col_b, CASE WHEN count(dropoff_longitude + pickup_dist_from_center) >= 2 AND regr_sxx(dropoff_longitude, pickup_dist_from_center) > 0 AND regr_syy(dropoff_longitude, pickup_dist_from_center) > 0 THEN regr_sxy(dropoff_longitude, pickup_dist_from_center) / sqrt(regr_sxx(dropoff_longitude, pickup_dist_from_center) * regr_syy(dropoff_longitude, pickup_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 3 AS ia, 14 AS ib, 'dropoff_longitude' AS col_a, 'dropoff_dist_from_center' AS col_b, CASE WHEN count(dropoff_longitude + dropoff_dist_from_center) >= 2 AND regr_sxx(dropoff_longitude, dropoff_dist_from_center) > 0 AND regr_syy(dropoff_longitude, dropoff_dist_from_center) > 0 THEN regr_sxy(dropoff_longitude, dropoff_dist_from_center) / sqrt(regr_sxx(dropoff_longitude, dropoff_dist_from_center) * regr_syy(dropoff_longitude, dropoff_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 3 AS ia, 15 AS ib, 'dropoff_longitude' AS col_a, 'is_weekend' AS col_b, CASE WHEN count(dropoff_longitude + is_weekend) >= 2 AND regr_sxx(dropoff_longitude, is_weekend) > 0 AND regr_syy(dropoff_longitude, is_weekend) > 0 THEN regr_sxy(dropoff_longitude, is_weekend) / sqrt(regr_sxx(dropoff_longitude, is_weekend) * regr_syy(dropoff_longitude, is_weekend)) END AS r FROM p
  UNION ALL SELECT 3 AS ia, 16 AS ib, 'dropoff_longitude' AS col_a, 'is_rush_hour' AS col_b, CASE WHEN count(dropoff_longitude + is_rush_hour) >= 2 AND regr_sxx(dropoff_longitude, is_rush_hour) > 0 AND regr_syy(dropoff_longitude, is_rush_hour) > 0 THEN regr_sxy(dropoff_longitude, is_rush_hour) / sqrt(regr_sxx(dropoff_longitude, is_rush_hour) * regr_syy(dropoff_longitude, is_rush_hour)) END AS r FROM p
  UNION ALL SELECT 4 AS ia, 0 AS ib, 'dropoff_latitude' AS col_a, 'fare_amount' AS col_b, CASE WHEN count(dropoff_latitude + fare_amount) >= 2 AND regr_sxx(dropoff_latitude, fare_amount) > 0 AND regr_syy(dropoff_latitude, fare_amount) > 0 THEN regr_sxy(dropoff_latitude, fare_amount) / sqrt(regr_sxx(dropoff_latitude, fare_amount) * regr_syy(dropoff_latitude, fare_amount)) END AS r FROM p
  UNION ALL SELECT 4 AS ia, 1 AS ib, 'dropoff_latitude' AS col_a, 'pickup_longitude' AS col_b, CASE WHEN count(dropoff_latitude + pickup_longitude) >= 2 AND regr_sxx(dropoff_latitude, pickup_longitude) > 0 AND regr_syy(dropoff_latitude, pickup_longitude) > 0 THEN regr_sxy(dropoff_latitude, pickup_longitude) / sqrt(regr_sxx(dropoff_latitude, pickup_longitude) * regr_syy(dropoff_latitude, pickup_longitude)) END AS r FROM p
  UNION ALL SELECT 4 AS ia, 2 AS ib, 'dropoff_latitude' AS col_a, 'pickup_latitude' AS col_b, CASE WHEN count(dropoff_latitude + pickup_latitude) >= 2 AND regr_sxx(dropoff_latitude, pickup_latitude) > 0 AND regr_syy(dropoff_latitude, pickup_latitude) > 0 THEN regr_sxy(dropoff_latitude, pickup_latitude) / sqrt(regr_sxx(dropoff_latitude, pickup_latitude) * regr_syy(dropoff_latitude, pickup_latitude)) END AS r FROM p
  UNION ALL SELECT 4 AS ia, 3 AS ib, 'dropoff_latitude' AS col_a, 'dropoff_longitude' AS col_b, CASE WHEN count(dropoff_latitude + dropoff_longitude) >= 2 AND regr_sxx(dropoff_latitude, dropoff_longitude) > 0 AND regr_syy(dropoff_latitude, dropoff_longitude) > 0 THEN regr_sxy(dropoff_latitude, dropoff_longitude) / sqrt(regr_sxx(dropoff_latitude, dropoff_longitude) * regr_syy(dropoff_latitude, dropoff_longitude)) END AS r FROM p
  UNION ALL SELECT 4 AS ia, 4 AS ib, 'dropoff_latitude' AS col_a, 'dropoff_latitude' AS col_b, CASE WHEN regr_sxx(dropoff_latitude, dropoff_latitude) > 0 THEN 1.0 END AS r FROM p
  UNION ALL SELECT 4 AS ia, 5 AS ib, 'dropoff_latitude' AS col_a, 'passenger_count' AS col_b, CASE WHEN count(dropoff_latitude + passenger_count) >= 2 AND regr_sxx(dropoff_latitude, passenger_count) > 0 AND regr_syy(dropoff_latitude, passenger_count) > 0 THEN regr_sxy(dropoff_latitude, passenger_count) / sqrt(regr_sxx(dropoff_latitude, passenger_count) * regr_syy(dropoff_latitude, passenger_count)) END AS r FROM p
  UNION ALL SELECT 4 AS ia, 6 AS ib, 'dropoff_latitude' AS col_a, 'hour' AS col_b, CASE WHEN count(dropoff_latitude + hour) >= 2 AND regr_sxx(dropoff_latitude, hour) > 0 AND regr_syy(dropoff_latitude, hour) > 0 THEN regr_sxy(dropoff_latitude, hour) / sqrt(regr_sxx(dropoff_latitude, hour) * regr_syy(dropoff_latitude, hour)) END AS r FROM p
  UNION ALL SELECT 4 AS ia, 7 AS ib, 'dropoff_latitude' AS col_a, 'day' AS col_b, CASE WHEN count(dropoff_latitude + day) >= 2 AND regr_sxx(dropoff_latitude, day) > 0 AND regr_syy(dropoff_latitude, day) > 0 THEN regr_sxy(dropoff_latitude, day) / sqrt(regr_sxx(dropoff_latitude, day) * regr_syy(dropoff_latitude, day)) END AS r FROM p
  UNION ALL SELECT 4 AS ia, 8 AS ib, 'dropoff_latitude' AS col_a, 'month' AS col_b, CASE WHEN count(dropoff_latitude + month) >= 2 AND regr_sxx(dropoff_latitude, month) > 0 AND regr_syy(dropoff_latitude, month) > 0 THEN regr_sxy(dropoff_latitude, month) / sqrt(regr_sxx(dropoff_latitude, month) * regr_syy(dropoff_latitude, month)) END AS r FROM p
  UNION ALL SELECT 4 AS ia, 9 AS ib, 'dropoff_latitude' AS col_a, 'year' AS col_b, CASE WHEN count(dropoff_latitude + year) >= 2 AND regr_sxx(dropoff_latitude, year) > 0 AND regr_syy(dropoff_latitude, year) > 0 THEN regr_sxy(dropoff_latitude, year) / sqrt(regr_sxx(dropoff_latitude, year) * regr_syy(dropoff_latitude, year)) END AS r FROM p
  UNION ALL SELECT 4 AS ia, 10 AS ib, 'dropoff_latitude' AS col_a, 'dayofweek' AS col_b, CASE WHEN count(dropoff_latitude + dayofweek) >= 2 AND regr_sxx(dropoff_latitude, dayofweek) > 0 AND regr_syy(dropoff_latitude, dayofweek) > 0 THEN regr_sxy(dropoff_latitude, dayofweek) / sqrt(regr_sxx(dropoff_latitude, dayofweek) * regr_syy(dropoff_latitude, dayofweek)) END AS r FROM p
  UNION ALL SELECT 4 AS ia, 11 AS ib, 'dropoff_latitude' AS col_a, 'dist_travel_km' AS col_b, CASE WHEN count(dropoff_latitude + dist_travel_km) >= 2 AND regr_sxx(dropoff_latitude, dist_travel_km) > 0 AND regr_syy(dropoff_latitude, dist_travel_km) > 0 THEN regr_sxy(dropoff_latitude, dist_travel_km) / sqrt(regr_sxx(dropoff_latitude, dist_travel_km) * regr_syy(dropoff_latitude, dist_travel_km)) END AS r FROM p
  UNION ALL SELECT 4 AS ia, 12 AS ib, 'dropoff_latitude' AS col_a, 'bearing' AS col_b, CASE WHEN count(dropoff_latitude + bearing) >= 2 AND regr_sxx(dropoff_latitude, bearing) > 0 AND regr_syy(dropoff_latitude, bearing) > 0 THEN regr_sxy(dropoff_latitude, bearing) / sqrt(regr_sxx(dropoff_latitude, bearing) * regr_syy(dropoff_latitude, bearing)) END AS r FROM p
  UNION ALL SELECT 4 AS ia, 13 AS ib, 'dropoff_latitude' AS col_a, 'pickup_dist_from_center' AS col_b, CASE WHEN count(dropoff_latitude + pickup_dist_from_center) >= 2 AND regr_sxx(dropoff_latitude, pickup_dist_from_center) > 0 AND regr_syy(dropoff_latitude, pickup_dist_from_center) > 0 THEN regr_sxy(dropoff_latitude, pickup_dist_from_center) / sqrt(regr_sxx(dropoff_latitude, pickup_dist_from_center) * regr_syy(dropoff_latitude, pickup_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 4 AS ia, 14 AS ib, 'dropoff_latitude' AS col_a, 'dropoff_dist_from_center' AS col_b, CASE WHEN count(dropoff_latitude + dropoff_dist_from_center) >= 2 AND regr_sxx(dropoff_latitude, dropoff_dist_from_center) > 0 AND regr_syy(dropoff_latitude, dropoff_dist_from_center) > 0 THEN regr_sxy(dropoff_latitude, dropoff_dist_from_center) / sqrt(regr_sxx(dropoff_latitude, dropoff_dist_from_center) * regr_syy(dropoff_latitude, dropoff_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 4 AS ia, 15 AS ib, 'dropoff_latitude' AS col_a, 'is_weekend' AS col_b, CASE WHEN count(dropoff_latitude + is_weekend) >= 2 AND regr_sxx(dropoff_latitude, is_weekend) > 0 AND regr_syy(dropoff_latitude, is_weekend) > 0 THEN regr_sxy(dropoff_latitude, is_weekend) / sqrt(regr_sxx(dropoff_latitude, is_weekend) * regr_syy(dropoff_latitude, is_weekend)) END AS r FROM p
  UNION ALL SELECT 4 AS ia, 16 AS ib, 'dropoff_latitude' AS col_a, 'is_rush_hour' AS col_b, CASE WHEN count(dropoff_latitude + is_rush_hour) >= 2 AND regr_sxx(dropoff_latitude, is_rush_hour) > 0 AND regr_syy(dropoff_latitude, is_rush_hour) > 0 THEN regr_sxy(dropoff_latitude, is_rush_hour) / sqrt(regr_sxx(dropoff_latitude, is_rush_hour) * regr_syy(dropoff_latitude, is_rush_hour)) END AS r FROM p
  UNION ALL SELECT 5 AS ia, 0 AS ib, 'passenger_count' AS col_a, 'fare_amount' AS col_b, CASE WHEN count(passenger_count + fare_amount) >= 2 AND regr_sxx(passenger_count, fare_amount) > 0 AND regr_syy(passenger_count, fare_amount) > 0 THEN regr_sxy(passenger_count, fare_amount) / sqrt(regr_sxx(passenger_count, fare_amount) * regr_syy(passenger_count, fare_amount)) END AS r FROM p
  UNION ALL SELECT 5 AS ia, 1 AS ib, 'passenger_count' AS col_a, 'pickup_longitude' AS col_b, CASE WHEN count(passenger_count + pickup_longitude) >= 2 AND regr_sxx(passenger_count, pickup_longitude) > 0 AND regr_syy(passenger_count, pickup_longitude) > 0 THEN regr_sxy(passenger_count, pickup_longitude) / sqrt(regr_sxx(passenger_count, pickup_longitude) * regr_syy(passenger_count, pickup_longitude)) END AS r FROM p
  UNION ALL SELECT 5 AS ia, 2 AS ib, 'passenger_count' AS col_a, 'pickup_latitude' AS col_b, CASE WHEN count(passenger_count + pickup_latitude) >= 2 AND regr_sxx(passenger_count, pickup_latitude) > 0 AND regr_syy(passenger_count, pickup_latitude) > 0 THEN regr_sxy(passenger_count, pickup_latitude) / sqrt(regr_sxx(passenger_count, pickup_latitude) * regr_syy(passenger_count, pickup_latitude)) END AS r FROM p
  UNION ALL SELECT 5 AS ia, 3 AS ib, 'passenger_count' AS col_a, 'dropoff_longitude' AS col_b, CASE WHEN count(passenger_count + dropoff_longitude) >= 2 AND regr_sxx(passenger_count, dropoff_longitude) > 0 AND regr_syy(passenger_count, dropoff_longitude) > 0 THEN regr_sxy(passenger_count, dropoff_longitude) / sqrt(regr_sxx(passenger_count, dropoff_longitude) * regr_syy(passenger_count, dropoff_longitude)) END AS r FROM p
  UNION ALL SELECT 5 AS ia, 4 AS ib, 'passenger_count' AS col_a, 'dropoff_latitude' AS col_b, CASE WHEN count(passenger_count + dropoff_latitude) >= 2 AND regr_sxx(passenger_count, dropoff_latitude) > 0 AND regr_syy(passenger_count, dropoff_latitude) > 0 THEN regr_sxy(passenger_count, dropoff_latitude) / sqrt(regr_sxx(passenger_count, dropoff_latitude) * regr_syy(passenger_count, dropoff_latitude)) END AS r FROM p
  UNION ALL SELECT 5 AS ia, 5 AS ib, 'passenger_count' AS col_a, 'passenger_count' AS col_b, CASE WHEN regr_sxx(passenger_count, passenger_count) > 0 THEN 1.0 END AS r FROM p
  UNION ALL SELECT 5 AS ia, 6 AS ib, 'passenger_count' AS col_a, 'hour' AS col_b, CASE WHEN count(passenger_count + hour) >= 2 AND regr_sxx(passenger_count, hour) > 0 AND regr_syy(passenger_count, hour) > 0 THEN regr_sxy(passenger_count, hour) / sqrt(regr_sxx(passenger_count, hour) * regr_syy(passenger_count, hour)) END AS r FROM p
  UNION ALL SELECT 5 AS ia, 7 AS ib, 'passenger_count' AS col_a, 'day' AS col_b, CASE WHEN count(passenger_count + day) >= 2 AND regr_sxx(passenger_count, day) > 0 AND regr_syy(passenger_count, day) > 0 THEN regr_sxy(passenger_count, day) / sqrt(regr_sxx(passenger_count, day) * regr_syy(passenger_count, day)) END AS r FROM p
  UNION ALL SELECT 5 AS ia, 8 AS ib, 'passenger_count' AS col_a, 'month' AS col_b, CASE WHEN count(passenger_count + month) >= 2 AND regr_sxx(passenger_count, month) > 0 AND regr_syy(passenger_count, month) > 0 THEN regr_sxy(passenger_count, month) / sqrt(regr_sxx(passenger_count, month) * regr_syy(passenger_count, month)) END AS r FROM p
  UNION ALL SELECT 5 AS ia, 9 AS ib, 'passenger_count' AS col_a, 'year' AS col_b, CASE WHEN count(passenger_count + year) >= 2 AND regr_sxx(passenger_count, year) > 0 AND regr_syy(passenger_count, year) > 0 THEN regr_sxy(passenger_count, year) / sqrt(regr_sxx(passenger_count, year) * regr_syy(passenger_count, year)) END AS r FROM p
  UNION ALL SELECT 5 AS ia, 10 AS ib, 'passenger_count' AS col_a, 'dayofweek' AS col_b, CASE WHEN count(passenger_count + dayofweek) >= 2 AND regr_sxx(passenger_count, dayofweek) > 0 AND regr_syy(passenger_count, dayofweek) > 0 THEN regr_sxy(passenger_count, dayofweek) / sqrt(regr_sxx(passenger_count, dayofweek) * regr_syy(passenger_count, dayofweek)) END AS r FROM p
  UNION ALL SELECT 5 AS ia, 11 AS ib, 'passenger_count' AS col_a, 'dist_travel_km' AS col_b, CASE WHEN count(passenger_count + dist_travel_km) >= 2 AND regr_sxx(passenger_count, dist_travel_km) > 0 AND regr_syy(passenger_count, dist_travel_km) > 0 THEN regr_sxy(passenger_count, dist_travel_km) / sqrt(regr_sxx(passenger_count, dist_travel_km) * regr_syy(passenger_count, dist_travel_km)) END AS r FROM p
  UNION ALL SELECT 5 AS ia, 12 AS ib, 'passenger_count' AS col_a, 'bearing' AS col_b, CASE WHEN count(passenger_count + bearing) >= 2 AND regr_sxx(passenger_count, bearing) > 0 AND regr_syy(passenger_count, bearing) > 0 THEN regr_sxy(passenger_count, bearing) / sqrt(regr_sxx(passenger_count, bearing) * regr_syy(passenger_count, bearing)) END AS r FROM p
  UNION ALL SELECT 5 AS ia, 13 AS ib, 'passenger_count' AS col_a, 'pickup_dist_from_center' AS col_b, CASE WHEN count(passenger_count + pickup_dist_from_center) >= 2 AND regr_sxx(passenger_count, pickup_dist_from_center) > 0 AND regr_syy(passenger_count, pickup_dist_from_center) > 0 THEN regr_sxy(passenger_count, pickup_dist_from_center) / sqrt(regr_sxx(passenger_count, pickup_dist_from_center) * regr_syy(passenger_count, pickup_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 5 AS ia, 14 AS ib, 'passenger_count' AS col_a, 'dropoff_dist_from_center' AS col_b, CASE WHEN count(passenger_count + dropoff_dist_from_center) >= 2 AND regr_sxx(passenger_count, dropoff_dist_from_center) > 0 AND regr_syy(passenger_count, dropoff_dist_from_center) > 0 THEN regr_sxy(passenger_count, dropoff_dist_from_center) / sqrt(regr_sxx(passenger_count, dropoff_dist_from_center) * regr_syy(passenger_count, dropoff_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 5 AS ia, 15 AS ib, 'passenger_count' AS col_a, 'is_weekend' AS col_b, CASE WHEN count(passenger_count + is_weekend) >= 2 AND regr_sxx(passenger_count, is_weekend) > 0 AND regr_syy(passenger_count, is_weekend) > 0 THEN regr_sxy(passenger_count, is_weekend) / sqrt(regr_sxx(passenger_count, is_weekend) * regr_syy(passenger_count, is_weekend)) END AS r FROM p
  UNION ALL SELECT 5 AS ia, 16 AS ib, 'passenger_count' AS col_a, 'is_rush_hour' AS col_b, CASE WHEN count(passenger_count + is_rush_hour) >= 2 AND regr_sxx(passenger_count, is_rush_hour) > 0 AND regr_syy(passenger_count, is_rush_hour) > 0 THEN regr_sxy(passenger_count, is_rush_hour) / sqrt(regr_sxx(passenger_count, is_rush_hour) * regr_syy(passenger_count, is_rush_hour)) END AS r FROM p
  UNION ALL SELECT 6 AS ia, 0 AS ib, 'hour' AS col_a, 'fare_amount' AS col_b, CASE WHEN count(hour + fare_amount) >= 2 AND regr_sxx(hour, fare_amount) > 0 AND regr_syy(hour, fare_amount) > 0 THEN regr_sxy(hour, fare_amount) / sqrt(regr_sxx(hour, fare_amount) * regr_syy(hour, fare_amount)) END AS r FROM p
  UNION ALL SELECT 6 AS ia, 1 AS ib, 'hour' AS col_a, 'pickup_longitude' AS col_b, CASE WHEN count(hour + pickup_longitude) >= 2 AND regr_sxx(hour, pickup_longitude) > 0 AND regr_syy(hour, pickup_longitude) > 0 THEN regr_sxy(hour, pickup_longitude) / sqrt(regr_sxx(hour, pickup_longitude) * regr_syy(hour, pickup_longitude)) END AS r FROM p
  UNION ALL SELECT 6 AS ia, 2 AS ib, 'hour' AS col_a, 'pickup_latitude' AS col_b, CASE WHEN count(hour + pickup_latitude) >= 2 AND regr_sxx(hour, pickup_latitude) > 0 AND regr_syy(hour, pickup_latitude) > 0 THEN regr_sxy(hour, pickup_latitude) / sqrt(regr_sxx(hour, pickup_latitude) * regr_syy(hour, pickup_latitude)) END AS r FROM p
  UNION ALL SELECT 6 AS ia, 3 AS ib, 'hour' AS col_a, 'dropoff_longitude' AS col_b, CASE WHEN count(hour + dropoff_longitude) >= 2 AND regr_sxx(hour, dropoff_longitude) > 0 AND regr_syy(hour, dropoff_longitude) > 0 THEN regr_sxy(hour, dropoff_longitude) / sqrt(regr_sxx(hour, dropoff_longitude) * regr_syy(hour, dropoff_longitude)) END AS r FROM p
  UNION ALL SELECT 6 AS ia, 4 AS ib, 'hour' AS col_a, 'dropoff_latitude' AS col_b, CASE WHEN count(hour + dropoff_latitude) >= 2 AND regr_sxx(hour, dropoff_latitude) > 0 AND regr_syy(hour, dropoff_latitude) > 0 THEN regr_sxy(hour, dropoff_latitude) / sqrt(regr_sxx(hour, dropoff_latitude) * regr_syy(hour, dropoff_latitude)) END AS r FROM p
  UNION ALL SELECT 6 AS ia, 5 AS ib, 'hour' AS col_a, 'passenger_count' AS col_b, CASE WHEN count(hour + passenger_count) >= 2 AND regr_sxx(hour, passenger_count) > 0 AND regr_syy(hour, passenger_count) > 0 THEN regr_sxy(hour, passenger_count) / sqrt(regr_sxx(hour, passenger_count) * regr_syy(hour, passenger_count)) END AS r FROM p
  UNION ALL SELECT 6 AS ia, 6 AS ib, 'hour' AS col_a, 'hour' AS col_b, CASE WHEN regr_sxx(hour, hour) > 0 THEN 1.0 END AS r FROM p
  UNION ALL SELECT 6 AS ia, 7 AS ib, 'hour' AS col_a, 'day' AS col_b, CASE WHEN count(hour + day) >= 2 AND regr_sxx(hour, day) > 0 AND regr_syy(hour, day) > 0 THEN regr_sxy(hour, day) / sqrt(regr_sxx(hour, day) * regr_syy(hour, day)) END AS r FROM p
  UNION ALL SELECT 6 AS ia, 8 AS ib, 'hour' AS col_a, 'month' AS col_b, CASE WHEN count(hour + month) >= 2 AND regr_sxx(hour, month) > 0 AND regr_syy(hour, month) > 0 THEN regr_sxy(hour, month) / sqrt(regr_sxx(hour, month) * regr_syy(hour, month)) END AS r FROM p
  UNION ALL SELECT 6 AS ia, 9 AS ib, 'hour' AS col_a, 'year' AS col_b, CASE WHEN count(hour + year) >= 2 AND regr_sxx(hour, year) > 0 AND regr_syy(hour, year) > 0 THEN regr_sxy(hour, year) / sqrt(regr_sxx(hour, year) * regr_syy(hour, year)) END AS r FROM p
  UNION ALL SELECT 6 AS ia, 10 AS ib, 'hour' AS col_a, 'dayofweek' AS col_b, CASE WHEN count(hour + dayofweek) >= 2 AND regr_sxx(hour, dayofweek) > 0 AND regr_syy(hour, dayofweek) > 0 THEN regr_sxy(hour, dayofweek) / sqrt(regr_sxx(hour, dayofweek) * regr_syy(hour, dayofweek)) END AS r FROM p
  UNION ALL SELECT 6 AS ia, 11 AS ib, 'hour' AS col_a, 'dist_travel_km' AS col_b, CASE WHEN count(hour + dist_travel_km) >= 2 AND regr_sxx(hour, dist_travel_km) > 0 AND regr_syy(hour, dist_travel_km) > 0 THEN regr_sxy(hour, dist_travel_km) / sqrt(regr_sxx(hour, dist_travel_km) * regr_syy(hour, dist_travel_km)) END AS r FROM p
  UNION ALL SELECT 6 AS ia, 12 AS ib, 'hour' AS col_a, 'bearing' AS col_b, CASE WHEN count(hour + bearing) >= 2 AND regr_sxx(hour, bearing) > 0 AND regr_syy(hour, bearing) > 0 THEN regr_sxy(hour, bearing) / sqrt(regr_sxx(hour, bearing) * regr_syy(hour, bearing)) END AS r FROM p
  UNION ALL SELECT 6 AS ia, 13 AS ib, 'hour' AS col_a, 'pickup_dist_from_center' AS col_b, CASE WHEN count(hour + pickup_dist_from_center) >= 2 AND regr_sxx(hour, pickup_dist_from_center) > 0 AND regr_syy(hour, pickup_dist_from_center) > 0 THEN regr_sxy(hour, pickup_dist_from_center) / sqrt(regr_sxx(hour, pickup_dist_from_center) * regr_syy(hour, pickup_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 6 AS ia, 14 AS ib, 'hour' AS col_a, 'dropoff_dist_from_center' AS col_b, CASE WHEN count(hour + dropoff_dist_from_center) >= 2 AND regr_sxx(hour, dropoff_dist_from_center) > 0 AND regr_syy(hour, dropoff_dist_from_center) > 0 THEN regr_sxy(hour, dropoff_dist_from_center) / sqrt(regr_sxx(hour, dropoff_dist_from_center) * regr_syy(hour, dropoff_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 6 AS ia, 15 AS ib, 'hour' AS col_a, 'is_weekend' AS col_b, CASE WHEN count(hour + is_weekend) >= 2 AND regr_sxx(hour, is_weekend) > 0 AND regr_syy(hour, is_weekend) > 0 THEN regr_sxy(hour, is_weekend) / sqrt(regr_sxx(hour, is_weekend) * regr_syy(hour, is_weekend)) END AS r FROM p
  UNION ALL SELECT 6 AS ia, 16 AS ib, 'hour' AS col_a, 'is_rush_hour' AS col_b, CASE WHEN count(hour + is_rush_hour) >= 2 AND regr_sxx(hour, is_rush_hour) > 0 AND regr_syy(hour, is_rush_hour) > 0 THEN regr_sxy(hour, is_rush_hour) / sqrt(regr_sxx(hour, is_rush_hour) * regr_syy(hour, is_rush_hour)) END AS r FROM p
  UNION ALL SELECT 7 AS ia, 0 AS ib, 'day' AS col_a, 'fare_amount' AS col_b, CASE WHEN count(day + fare_amount) >= 2 AND regr_sxx(day, fare_amount) > 0 AND regr_syy(day, fare_amount) > 0 THEN regr_sxy(day, fare_amount) / sqrt(regr_sxx(day, fare_amount) * regr_syy(day, fare_amount)) END AS r FROM p
  UNION ALL SELECT 7 AS ia, 1 AS ib, 'day' AS col_a, 'pickup_longitude' AS col_b, CASE WHEN count(day + pickup_longitude) >= 2 AND regr_sxx(day, pickup_longitude) > 0 AND regr_syy(day, pickup_longitude) > 0 THEN regr_sxy(day, pickup_longitude) / sqrt(regr_sxx(day, pickup_longitude) * regr_syy(day, pickup_longitude)) END AS r FROM p
  UNION ALL SELECT 7 AS ia, 2 AS ib, 'day' AS col_a, 'pickup_latitude' AS col_b, CASE WHEN count(day + pickup_latitude) >= 2 AND regr_sxx(day, pickup_latitude) > 0 AND regr_syy(day, pickup_latitude) > 0 THEN regr_sxy(day, pickup_latitude) / sqrt(regr_sxx(day, pickup_latitude) * regr_syy(day, pickup_latitude)) END AS r FROM p
  UNION ALL SELECT 7 AS ia, 3 AS ib, 'day' AS col_a, 'dropoff_longitude' AS col_b, CASE WHEN count(day + dropoff_longitude) >= 2 AND regr_sxx(day, dropoff_longitude) > 0 AND regr_syy(day, dropoff_longitude) > 0 THEN regr_sxy(day, dropoff_longitude) / sqrt(regr_sxx(day, dropoff_longitude) * regr_syy(day, dropoff_longitude)) END AS r FROM p
  UNION ALL SELECT 7 AS ia, 4 AS ib, 'day' AS col_a, 'dropoff_latitude' AS col_b, CASE WHEN count(day + dropoff_latitude) >= 2 AND regr_sxx(day, dropoff_latitude) > 0 AND regr_syy(day, dropoff_latitude) > 0 THEN regr_sxy(day, dropoff_latitude) / sqrt(regr_sxx(day, dropoff_latitude) * regr_syy(day, dropoff_latitude)) END AS r FROM p
  UNION ALL SELECT 7 AS ia, 5 AS ib, 'day' AS col_a, 'passenger_count' AS col_b, CASE WHEN count(day + passenger_count) >= 2 AND regr_sxx(day, passenger_count) > 0 AND regr_syy(day, passenger_count) > 0 THEN regr_sxy(day, passenger_count) / sqrt(regr_sxx(day, passenger_count) * regr_syy(day, passenger_count)) END AS r FROM p
  UNION ALL SELECT 7 AS ia, 6 AS ib, 'day' AS col_a, 'hour' AS col_b, CASE WHEN count(day + hour) >= 2 AND regr_sxx(day, hour) > 0 AND regr_syy(day, hour) > 0 THEN regr_sxy(day, hour) / sqrt(regr_sxx(day, hour) * regr_syy(day, hour)) END AS r FROM p
  UNION ALL SELECT 7 AS ia, 7 AS ib, 'day' AS col_a, 'day' AS col_b, CASE WHEN regr_sxx(day, day) > 0 THEN 1.0 END AS r FROM p
  UNION ALL SELECT 7 AS ia, 8 AS ib, 'day' AS col_a, 'month' AS col_b, CASE WHEN count(day + month) >= 2 AND regr_sxx(day, month) > 0 AND regr_syy(day, month) > 0 THEN regr_sxy(day, month) / sqrt(regr_sxx(day, month) * regr_syy(day, month)) END AS r FROM p
  UNION ALL SELECT 7 AS ia, 9 AS ib, 'day' AS col_a, 'year' AS col_b, CASE WHEN count(day + year) >= 2 AND regr_sxx(day, year) > 0 AND regr_syy(day, year) > 0 THEN regr_sxy(day, year) / sqrt(regr_sxx(day, year) * regr_syy(day, year)) END AS r FROM p
  UNION ALL SELECT 7 AS ia, 10 AS ib, 'day' AS col_a, 'dayofweek' AS col_b, CASE WHEN count(day + dayofweek) >= 2 AND regr_sxx(day, dayofweek) > 0 AND regr_syy(day, dayofweek) > 0 THEN regr_sxy(day, dayofweek) / sqrt(regr_sxx(day, dayofweek) * regr_syy(day, dayofweek)) END AS r FROM p
  UNION ALL SELECT 7 AS ia, 11 AS ib, 'day' AS col_a, 'dist_travel_km' AS col_b, CASE WHEN count(day + dist_travel_km) >= 2 AND regr_sxx(day, dist_travel_km) > 0 AND regr_syy(day, dist_travel_km) > 0 THEN regr_sxy(day, dist_travel_km) / sqrt(regr_sxx(day, dist_travel_km) * regr_syy(day, dist_travel_km)) END AS r FROM p
  UNION ALL SELECT 7 AS ia, 12 AS ib, 'day' AS col_a, 'bearing' AS col_b, CASE WHEN count(day + bearing) >= 2 AND regr_sxx(day, bearing) > 0 AND regr_syy(day, bearing) > 0 THEN regr_sxy(day, bearing) / sqrt(regr_sxx(day, bearing) * regr_syy(day, bearing)) END AS r FROM p
  UNION ALL SELECT 7 AS ia, 13 AS ib, 'day' AS col_a, 'pickup_dist_from_center' AS col_b, CASE WHEN count(day + pickup_dist_from_center) >= 2 AND regr_sxx(day, pickup_dist_from_center) > 0 AND regr_syy(day, pickup_dist_from_center) > 0 THEN regr_sxy(day, pickup_dist_from_center) / sqrt(regr_sxx(day, pickup_dist_from_center) * regr_syy(day, pickup_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 7 AS ia, 14 AS ib, 'day' AS col_a, 'dropoff_dist_from_center' AS col_b, CASE WHEN count(day + dropoff_dist_from_center) >= 2 AND regr_sxx(day, dropoff_dist_from_center) > 0 AND regr_syy(day, dropoff_dist_from_center) > 0 THEN regr_sxy(day, dropoff_dist_from_center) / sqrt(regr_sxx(day, dropoff_dist_from_center) * regr_syy(day, dropoff_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 7 AS ia, 15 AS ib, 'day' AS col_a, 'is_weekend' AS col_b, CASE WHEN count(day + is_weekend) >= 2 AND regr_sxx(day, is_weekend) > 0 AND regr_syy(day, is_weekend) > 0 THEN regr_sxy(day, is_weekend) / sqrt(regr_sxx(day, is_weekend) * regr_syy(day, is_weekend)) END AS r FROM p
  UNION ALL SELECT 7 AS ia, 16 AS ib, 'day' AS col_a, 'is_rush_hour' AS col_b, CASE WHEN count(day + is_rush_hour) >= 2 AND regr_sxx(day, is_rush_hour) > 0 AND regr_syy(day, is_rush_hour) > 0 THEN regr_sxy(day, is_rush_hour) / sqrt(regr_sxx(day, is_rush_hour) * regr_syy(day, is_rush_hour)) END AS r FROM p
  UNION ALL SELECT 8 AS ia, 0 AS ib, 'month' AS col_a, 'fare_amount' AS col_b, CASE WHEN count(month + fare_amount) >= 2 AND regr_sxx(month, fare_amount) > 0 AND regr_syy(month, fare_amount) > 0 THEN regr_sxy(month, fare_amount) / sqrt(regr_sxx(month, fare_amount) * regr_syy(month, fare_amount)) END AS r FROM p
  UNION ALL SELECT 8 AS ia, 1 AS ib, 'month' AS col_a, 'pickup_longitude' AS col_b, CASE WHEN count(month + pickup_longitude) >= 2 AND regr_sxx(month, pickup_longitude) > 0 AND regr_syy(month, pickup_longitude) > 0 THEN regr_sxy(month, pickup_longitude) / sqrt(regr_sxx(month, pickup_longitude) * regr_syy(month, pickup_longitude)) END AS r FROM p
  UNION ALL SELECT 8 AS ia, 2 AS ib, 'month' AS col_a, 'pickup_latitude' AS col_b, CASE WHEN count(month + pickup_latitude) >= 2 AND regr_sxx(month, pickup_latitude) > 0 AND regr_syy(month, pickup_latitude) > 0 THEN regr_sxy(month, pickup_latitude) / sqrt(regr_sxx(month, pickup_latitude) * regr_syy(month, pickup_latitude)) END AS r FROM p
  UNION ALL SELECT 8 AS ia, 3 AS ib, 'month' AS col_a, 'dropoff_longitude' AS col_b, CASE WHEN count(month + dropoff_longitude) >= 2 AND regr_sxx(month, dropoff_longitude) > 0 AND regr_syy(month, dropoff_longitude) > 0 THEN regr_sxy(month, dropoff_longitude) / sqrt(regr_sxx(month, dropoff_longitude) * regr_syy(month, dropoff_longitude)) END AS r FROM p
  UNION ALL SELECT 8 AS ia, 4 AS ib, 'month' AS col_a, 'dropoff_latitude' AS col_b, CASE WHEN count(month + dropoff_latitude) >= 2 AND regr_sxx(month, dropoff_latitude) > 0 AND regr_syy(month, dropoff_latitude) > 0 THEN regr_sxy(month, dropoff_latitude) / sqrt(regr_sxx(month, dropoff_latitude) * regr_syy(month, dropoff_latitude)) END AS r FROM p
  UNION ALL SELECT 8 AS ia, 5 AS ib, 'month' AS col_a, 'passenger_count' AS col_b, CASE WHEN count(month + passenger_count) >= 2 AND regr_sxx(month, passenger_count) > 0 AND regr_syy(month, passenger_count) > 0 THEN regr_sxy(month, passenger_count) / sqrt(regr_sxx(month, passenger_count) * regr_syy(month, passenger_count)) END AS r FROM p
  UNION ALL SELECT 8 AS ia, 6 AS ib, 'month' AS col_a, 'hour' AS col_b, CASE WHEN count(month + hour) >= 2 AND regr_sxx(month, hour) > 0 AND regr_syy(month, hour) > 0 THEN regr_sxy(month, hour) / sqrt(regr_sxx(month, hour) * regr_syy(month, hour)) END AS r FROM p
  UNION ALL SELECT 8 AS ia, 7 AS ib, 'month' AS col_a, 'day' AS col_b, CASE WHEN count(month + day) >= 2 AND regr_sxx(month, day) > 0 AND regr_syy(month, day) > 0 THEN regr_sxy(month, day) / sqrt(regr_sxx(month, day) * regr_syy(month, day)) END AS r FROM p
  UNION ALL SELECT 8 AS ia, 8 AS ib, 'month' AS col_a, 'month' AS col_b, CASE WHEN regr_sxx(month, month) > 0 THEN 1.0 END AS r FROM p
  UNION ALL SELECT 8 AS ia, 9 AS ib, 'month' AS col_a, 'year' AS col_b, CASE WHEN count(month + year) >= 2 AND regr_sxx(month, year) > 0 AND regr_syy(month, year) > 0 THEN regr_sxy(month, year) / sqrt(regr_sxx(month, year) * regr_syy(month, year)) END AS r FROM p
  UNION ALL SELECT 8 AS ia, 10 AS ib, 'month' AS col_a, 'dayofweek' AS col_b, CASE WHEN count(month + dayofweek) >= 2 AND regr_sxx(month, dayofweek) > 0 AND regr_syy(month, dayofweek) > 0 THEN regr_sxy(month, dayofweek) / sqrt(regr_sxx(month, dayofweek) * regr_syy(month, dayofweek)) END AS r FROM p
  UNION ALL SELECT 8 AS ia, 11 AS ib, 'month' AS col_a, 'dist_travel_km' AS col_b, CASE WHEN count(month + dist_travel_km) >= 2 AND regr_sxx(month, dist_travel_km) > 0 AND regr_syy(month, dist_travel_km) > 0 THEN regr_sxy(month, dist_travel_km) / sqrt(regr_sxx(month, dist_travel_km) * regr_syy(month, dist_travel_km)) END AS r FROM p
  UNION ALL SELECT 8 AS ia, 12 AS ib, 'month' AS col_a, 'bearing' AS col_b, CASE WHEN count(month + bearing) >= 2 AND regr_sxx(month, bearing) > 0 AND regr_syy(month, bearing) > 0 THEN regr_sxy(month, bearing) / sqrt(regr_sxx(month, bearing) * regr_syy(month, bearing)) END AS r FROM p
  UNION ALL SELECT 8 AS ia, 13 AS ib, 'month' AS col_a, 'pickup_dist_from_center' AS col_b, CASE WHEN count(month + pickup_dist_from_center) >= 2 AND regr_sxx(month, pickup_dist_from_center) > 0 AND regr_syy(month, pickup_dist_from_center) > 0 THEN regr_sxy(month, pickup_dist_from_center) / sqrt(regr_sxx(month, pickup_dist_from_center) * regr_syy(month, pickup_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 8 AS ia, 14 AS ib, 'month' AS col_a, 'dropoff_dist_from_center' AS col_b, CASE WHEN count(month + dropoff_dist_from_center) >= 2 AND regr_sxx(month, dropoff_dist_from_center) > 0 AND regr_syy(month, dropoff_dist_from_center) > 0 THEN regr_sxy(month, dropoff_dist_from_center) / sqrt(regr_sxx(month, dropoff_dist_from_center) * regr_syy(month, dropoff_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 8 AS ia, 15 AS ib, 'month' AS col_a, 'is_weekend' AS col_b, CASE WHEN count(month + is_weekend) >= 2 AND regr_sxx(month, is_weekend) > 0 AND regr_syy(month, is_weekend) > 0 THEN regr_sxy(month, is_weekend) / sqrt(regr_sxx(month, is_weekend) * regr_syy(month, is_weekend)) END AS r FROM p
  UNION ALL SELECT 8 AS ia, 16 AS ib, 'month' AS col_a, 'is_rush_hour' AS col_b, CASE WHEN count(month + is_rush_hour) >= 2 AND regr_sxx(month, is_rush_hour) > 0 AND regr_syy(month, is_rush_hour) > 0 THEN regr_sxy(month, is_rush_hour) / sqrt(regr_sxx(month, is_rush_hour) * regr_syy(month, is_rush_hour)) END AS r FROM p
  UNION ALL SELECT 9 AS ia, 0 AS ib, 'year' AS col_a, 'fare_amount' AS col_b, CASE WHEN count(year + fare_amount) >= 2 AND regr_sxx(year, fare_amount) > 0 AND regr_syy(year, fare_amount) > 0 THEN regr_sxy(year, fare_amount) / sqrt(regr_sxx(year, fare_amount) * regr_syy(year, fare_amount)) END AS r FROM p
  UNION ALL SELECT 9 AS ia, 1 AS ib, 'year' AS col_a, 'pickup_longitude' AS col_b, CASE WHEN count(year + pickup_longitude) >= 2 AND regr_sxx(year, pickup_longitude) > 0 AND regr_syy(year, pickup_longitude) > 0 THEN regr_sxy(year, pickup_longitude) / sqrt(regr_sxx(year, pickup_longitude) * regr_syy(year, pickup_longitude)) END AS r FROM p
  UNION ALL SELECT 9 AS ia, 2 AS ib, 'year' AS col_a, 'pickup_latitude' AS col_b, CASE WHEN count(year + pickup_latitude) >= 2 AND regr_sxx(year, pickup_latitude) > 0 AND regr_syy(year, pickup_latitude) > 0 THEN regr_sxy(year, pickup_latitude) / sqrt(regr_sxx(year, pickup_latitude) * regr_syy(year, pickup_latitude)) END AS r FROM p
  UNION ALL SELECT 9 AS ia, 3 AS ib, 'year' AS col_a, 'dropoff_longitude' AS col_b, CASE WHEN count(year + dropoff_longitude) >= 2 AND regr_sxx(year, dropoff_longitude) > 0 AND regr_syy(year, dropoff_longitude) > 0 THEN regr_sxy(year, dropoff_longitude) / sqrt(regr_sxx(year, dropoff_longitude) * regr_syy(year, dropoff_longitude)) END AS r FROM p
  UNION ALL SELECT 9 AS ia, 4 AS ib, 'year' AS col_a, 'dropoff_latitude' AS col_b, CASE WHEN count(year + dropoff_latitude) >= 2 AND regr_sxx(year, dropoff_latitude) > 0 AND regr_syy(year, dropoff_latitude) > 0 THEN regr_sxy(year, dropoff_latitude) / sqrt(regr_sxx(year, dropoff_latitude) * regr_syy(year, dropoff_latitude)) END AS r FROM p
  UNION ALL SELECT 9 AS ia, 5 AS ib, 'year' AS col_a, 'passenger_count' AS col_b, CASE WHEN count(year + passenger_count) >= 2 AND regr_sxx(year, passenger_count) > 0 AND regr_syy(year, passenger_count) > 0 THEN regr_sxy(year, passenger_count) / sqrt(regr_sxx(year, passenger_count) * regr_syy(year, passenger_count)) END AS r FROM p
  UNION ALL SELECT 9 AS ia, 6 AS ib, 'year' AS col_a, 'hour' AS col_b, CASE WHEN count(year + hour) >= 2 AND regr_sxx(year, hour) > 0 AND regr_syy(year, hour) > 0 THEN regr_sxy(year, hour) / sqrt(regr_sxx(year, hour) * regr_syy(year, hour)) END AS r FROM p
  UNION ALL SELECT 9 AS ia, 7 AS ib, 'year' AS col_a, 'day' AS col_b, CASE WHEN count(year + day) >= 2 AND regr_sxx(year, day) > 0 AND regr_syy(year, day) > 0 THEN regr_sxy(year, day) / sqrt(regr_sxx(year, day) * regr_syy(year, day)) END AS r FROM p
  UNION ALL SELECT 9 AS ia, 8 AS ib, 'year' AS col_a, 'month' AS col_b, CASE WHEN count(year + month) >= 2 AND regr_sxx(year, month) > 0 AND regr_syy(year, month) > 0 THEN regr_sxy(year, month) / sqrt(regr_sxx(year, month) * regr_syy(year, month)) END AS r FROM p
  UNION ALL SELECT 9 AS ia, 9 AS ib, 'year' AS col_a, 'year' AS col_b, CASE WHEN regr_sxx(year, year) > 0 THEN 1.0 END AS r FROM p
  UNION ALL SELECT 9 AS ia, 10 AS ib, 'year' AS col_a, 'dayofweek' AS col_b, CASE WHEN count(year + dayofweek) >= 2 AND regr_sxx(year, dayofweek) > 0 AND regr_syy(year, dayofweek) > 0 THEN regr_sxy(year, dayofweek) / sqrt(regr_sxx(year, dayofweek) * regr_syy(year, dayofweek)) END AS r FROM p
  UNION ALL SELECT 9 AS ia, 11 AS ib, 'year' AS col_a, 'dist_travel_km' AS col_b, CASE WHEN count(year + dist_travel_km) >= 2 AND regr_sxx(year, dist_travel_km) > 0 AND regr_syy(year, dist_travel_km) > 0 THEN regr_sxy(year, dist_travel_km) / sqrt(regr_sxx(year, dist_travel_km) * regr_syy(year, dist_travel_km)) END AS r FROM p
  UNION ALL SELECT 9 AS ia, 12 AS ib, 'year' AS col_a, 'bearing' AS col_b, CASE WHEN count(year + bearing) >= 2 AND regr_sxx(year, bearing) > 0 AND regr_syy(year, bearing) > 0 THEN regr_sxy(year, bearing) / sqrt(regr_sxx(year, bearing) * regr_syy(year, bearing)) END AS r FROM p
  UNION ALL SELECT 9 AS ia, 13 AS ib, 'year' AS col_a, 'pickup_dist_from_center' AS col_b, CASE WHEN count(year + pickup_dist_from_center) >= 2 AND regr_sxx(year, pickup_dist_from_center) > 0 AND regr_syy(year, pickup_dist_from_center) > 0 THEN regr_sxy(year, pickup_dist_from_center) / sqrt(regr_sxx(year, pickup_dist_from_center) * regr_syy(year, pickup_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 9 AS ia, 14 AS ib, 'year' AS col_a, 'dropoff_dist_from_center' AS col_b, CASE WHEN count(year + dropoff_dist_from_center) >= 2 AND regr_sxx(year, dropoff_dist_from_center) > 0 AND regr_syy(year, dropoff_dist_from_center) > 0 THEN regr_sxy(year, dropoff_dist_from_center) / sqrt(regr_sxx(year, dropoff_dist_from_center) * regr_syy(year, dropoff_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 9 AS ia, 15 AS ib, 'year' AS col_a, 'is_weekend' AS col_b, CASE WHEN count(year + is_weekend) >= 2 AND regr_sxx(year, is_weekend) > 0 AND regr_syy(year, is_weekend) > 0 THEN regr_sxy(year, is_weekend) / sqrt(regr_sxx(year, is_weekend) * regr_syy(year, is_weekend)) END AS r FROM p
  UNION ALL SELECT 9 AS ia, 16 AS ib, 'year' AS col_a, 'is_rush_hour' AS col_b, CASE WHEN count(year + is_rush_hour) >= 2 AND regr_sxx(year, is_rush_hour) > 0 AND regr_syy(year, is_rush_hour) > 0 THEN regr_sxy(year, is_rush_hour) / sqrt(regr_sxx(year, is_rush_hour) * regr_syy(year, is_rush_hour)) END AS r FROM p
  UNION ALL SELECT 10 AS ia, 0 AS ib, 'dayofweek' AS col_a, 'fare_amount' AS col_b, CASE WHEN count(dayofweek + fare_amount) >= 2 AND regr_sxx(dayofweek, fare_amount) > 0 AND regr_syy(dayofweek, fare_amount) > 0 THEN regr_sxy(dayofweek, fare_amount) / sqrt(regr_sxx(dayofweek, fare_amount) * regr_syy(dayofweek, fare_amount)) END AS r FROM p
  UNION ALL SELECT 10 AS ia, 1 AS ib, 'dayofweek' AS col_a, 'pickup_longitude' AS col_b, CASE WHEN count(dayofweek + pickup_longitude) >= 2 AND regr_sxx(dayofweek, pickup_longitude) > 0 AND regr_syy(dayofweek, pickup_longitude) > 0 THEN regr_sxy(dayofweek, pickup_longitude) / sqrt(regr_sxx(dayofweek, pickup_longitude) * regr_syy(dayofweek, pickup_longitude)) END AS r FROM p
  UNION ALL SELECT 10 AS ia, 2 AS ib, 'dayofweek' AS col_a, 'pickup_latitude' AS col_b, CASE WHEN count(dayofweek + pickup_latitude) >= 2 AND regr_sxx(dayofweek, pickup_latitude) > 0 AND regr_syy(dayofweek, pickup_latitude) > 0 THEN regr_sxy(dayofweek, pickup_latitude) / sqrt(regr_sxx(dayofweek, pickup_latitude) * regr_syy(dayofweek, pickup_latitude)) END AS r FROM p
  UNION ALL SELECT 10 AS ia, 3 AS ib, 'dayofweek' AS col_a, 'dropoff_longitude' AS col_b, CASE WHEN count(dayofweek + dropoff_longitude) >= 2 AND regr_sxx(dayofweek, dropoff_longitude) > 0 AND regr_syy(dayofweek, dropoff_longitude) > 0 THEN regr_sxy(dayofweek, dropoff_longitude) / sqrt(regr_sxx(dayofweek, dropoff_longitude) * regr_syy(dayofweek, dropoff_longitude)) END AS r FROM p
  UNION ALL SELECT 10 AS ia, 4 AS ib, 'dayofweek' AS col_a, 'dropoff_latitude' AS col_b, CASE WHEN count(dayofweek + dropoff_latitude) >= 2 AND regr_sxx(dayofweek, dropoff_latitude) > 0 AND regr_syy(dayofweek, dropoff_latitude) > 0 THEN regr_sxy(dayofweek, dropoff_latitude) / sqrt(regr_sxx(dayofweek, dropoff_latitude) * regr_syy(dayofweek, dropoff_latitude)) END AS r FROM p
  UNION ALL SELECT 10 AS ia, 5 AS ib, 'dayofweek' AS col_a, 'passenger_count' AS col_b, CASE WHEN count(dayofweek + passenger_count) >= 2 AND regr_sxx(dayofweek, passenger_count) > 0 AND regr_syy(dayofweek, passenger_count) > 0 THEN regr_sxy(dayofweek, passenger_count) / sqrt(regr_sxx(dayofweek, passenger_count) * regr_syy(dayofweek, passenger_count)) END AS r FROM p
  UNION ALL SELECT 10 AS ia, 6 AS ib, 'dayofweek' AS col_a, 'hour' AS col_b, CASE WHEN count(dayofweek + hour) >= 2 AND regr_sxx(dayofweek, hour) > 0 AND regr_syy(dayofweek, hour) > 0 THEN regr_sxy(dayofweek, hour) / sqrt(regr_sxx(dayofweek, hour) * regr_syy(dayofweek, hour)) END AS r FROM p
  UNION ALL SELECT 10 AS ia, 7 AS ib, 'dayofweek' AS col_a, 'day' AS col_b, CASE WHEN count(dayofweek + day) >= 2 AND regr_sxx(dayofweek, day) > 0 AND regr_syy(dayofweek, day) > 0 THEN regr_sxy(dayofweek, day) / sqrt(regr_sxx(dayofweek, day) * regr_syy(dayofweek, day)) END AS r FROM p
  UNION ALL SELECT 10 AS ia, 8 AS ib, 'dayofweek' AS col_a, 'month' AS col_b, CASE WHEN count(dayofweek + month) >= 2 AND regr_sxx(dayofweek, month) > 0 AND regr_syy(dayofweek, month) > 0 THEN regr_sxy(dayofweek, month) / sqrt(regr_sxx(dayofweek, month) * regr_syy(dayofweek, month)) END AS r FROM p
  UNION ALL SELECT 10 AS ia, 9 AS ib, 'dayofweek' AS col_a, 'year' AS col_b, CASE WHEN count(dayofweek + year) >= 2 AND regr_sxx(dayofweek, year) > 0 AND regr_syy(dayofweek, year) > 0 THEN regr_sxy(dayofweek, year) / sqrt(regr_sxx(dayofweek, year) * regr_syy(dayofweek, year)) END AS r FROM p
  UNION ALL SELECT 10 AS ia, 10 AS ib, 'dayofweek' AS col_a, 'dayofweek' AS col_b, CASE WHEN regr_sxx(dayofweek, dayofweek) > 0 THEN 1.0 END AS r FROM p
  UNION ALL SELECT 10 AS ia, 11 AS ib, 'dayofweek' AS col_a, 'dist_travel_km' AS col_b, CASE WHEN count(dayofweek + dist_travel_km) >= 2 AND regr_sxx(dayofweek, dist_travel_km) > 0 AND regr_syy(dayofweek, dist_travel_km) > 0 THEN regr_sxy(dayofweek, dist_travel_km) / sqrt(regr_sxx(dayofweek, dist_travel_km) * regr_syy(dayofweek, dist_travel_km)) END AS r FROM p
  UNION ALL SELECT 10 AS ia, 12 AS ib, 'dayofweek' AS col_a, 'bearing' AS col_b, CASE WHEN count(dayofweek + bearing) >= 2 AND regr_sxx(dayofweek, bearing) > 0 AND regr_syy(dayofweek, bearing) > 0 THEN regr_sxy(dayofweek, bearing) / sqrt(regr_sxx(dayofweek, bearing) * regr_syy(dayofweek, bearing)) END AS r FROM p
  UNION ALL SELECT 10 AS ia, 13 AS ib, 'dayofweek' AS col_a, 'pickup_dist_from_center' AS col_b, CASE WHEN count(dayofweek + pickup_dist_from_center) >= 2 AND regr_sxx(dayofweek, pickup_dist_from_center) > 0 AND regr_syy(dayofweek, pickup_dist_from_center) > 0 THEN regr_sxy(dayofweek, pickup_dist_from_center) / sqrt(regr_sxx(dayofweek, pickup_dist_from_center) * regr_syy(dayofweek, pickup_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 10 AS ia, 14 AS ib, 'dayofweek' AS col_a, 'dropoff_dist_from_center' AS col_b, CASE WHEN count(dayofweek + dropoff_dist_from_center) >= 2 AND regr_sxx(dayofweek, dropoff_dist_from_center) > 0 AND regr_syy(dayofweek, dropoff_dist_from_center) > 0 THEN regr_sxy(dayofweek, dropoff_dist_from_center) / sqrt(regr_sxx(dayofweek, dropoff_dist_from_center) * regr_syy(dayofweek, dropoff_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 10 AS ia, 15 AS ib, 'dayofweek' AS col_a, 'is_weekend' AS col_b, CASE WHEN count(dayofweek + is_weekend) >= 2 AND regr_sxx(dayofweek, is_weekend) > 0 AND regr_syy(dayofweek, is_weekend) > 0 THEN regr_sxy(dayofweek, is_weekend) / sqrt(regr_sxx(dayofweek, is_weekend) * regr_syy(dayofweek, is_weekend)) END AS r FROM p
  UNION ALL SELECT 10 AS ia, 16 AS ib, 'dayofweek' AS col_a, 'is_rush_hour' AS col_b, CASE WHEN count(dayofweek + is_rush_hour) >= 2 AND regr_sxx(dayofweek, is_rush_hour) > 0 AND regr_syy(dayofweek, is_rush_hour) > 0 THEN regr_sxy(dayofweek, is_rush_hour) / sqrt(regr_sxx(dayofweek, is_rush_hour) * regr_syy(dayofweek, is_rush_hour)) END AS r FROM p
  UNION ALL SELECT 11 AS ia, 0 AS ib, 'dist_travel_km' AS col_a, 'fare_amount' AS col_b, CASE WHEN count(dist_travel_km + fare_amount) >= 2 AND regr_sxx(dist_travel_km, fare_amount) > 0 AND regr_syy(dist_travel_km, fare_amount) > 0 THEN regr_sxy(dist_travel_km, fare_amount) / sqrt(regr_sxx(dist_travel_km, fare_amount) * regr_syy(dist_travel_km, fare_amount)) END AS r FROM p
  UNION ALL SELECT 11 AS ia, 1 AS ib, 'dist_travel_km' AS col_a, 'pickup_longitude' AS col_b, CASE WHEN count(dist_travel_km + pickup_longitude) >= 2 AND regr_sxx(dist_travel_km, pickup_longitude) > 0 AND regr_syy(dist_travel_km, pickup_longitude) > 0 THEN regr_sxy(dist_travel_km, pickup_longitude) / sqrt(regr_sxx(dist_travel_km, pickup_longitude) * regr_syy(dist_travel_km, pickup_longitude)) END AS r FROM p
  UNION ALL SELECT 11 AS ia, 2 AS ib, 'dist_travel_km' AS col_a, 'pickup_latitude' AS col_b, CASE WHEN count(dist_travel_km + pickup_latitude) >= 2 AND regr_sxx(dist_travel_km, pickup_latitude) > 0 AND regr_syy(dist_travel_km, pickup_latitude) > 0 THEN regr_sxy(dist_travel_km, pickup_latitude) / sqrt(regr_sxx(dist_travel_km, pickup_latitude) * regr_syy(dist_travel_km, pickup_latitude)) END AS r FROM p
  UNION ALL SELECT 11 AS ia, 3 AS ib, 'dist_travel_km' AS col_a, 'dropoff_longitude' AS col_b, CASE WHEN count(dist_travel_km + dropoff_longitude) >= 2 AND regr_sxx(dist_travel_km, dropoff_longitude) > 0 AND regr_syy(dist_travel_km, dropoff_longitude) > 0 THEN regr_sxy(dist_travel_km, dropoff_longitude) / sqrt(regr_sxx(dist_travel_km, dropoff_longitude) * regr_syy(dist_travel_km, dropoff_longitude)) END AS r FROM p
  UNION ALL SELECT 11 AS ia, 4 AS ib, 'dist_travel_km' AS col_a, 'dropoff_latitude' AS col_b, CASE WHEN count(dist_travel_km + dropoff_latitude) >= 2 AND regr_sxx(dist_travel_km, dropoff_latitude) > 0 AND regr_syy(dist_travel_km, dropoff_latitude) > 0 THEN regr_sxy(dist_travel_km, dropoff_latitude) / sqrt(regr_sxx(dist_travel_km, dropoff_latitude) * regr_syy(dist_travel_km, dropoff_latitude)) END AS r FROM p
  UNION ALL SELECT 11 AS ia, 5 AS ib, 'dist_travel_km' AS col_a, 'passenger_count' AS col_b, CASE WHEN count(dist_travel_km + passenger_count) >= 2 AND regr_sxx(dist_travel_km, passenger_count) > 0 AND regr_syy(dist_travel_km, passenger_count) > 0 THEN regr_sxy(dist_travel_km, passenger_count) / sqrt(regr_sxx(dist_travel_km, passenger_count) * regr_syy(dist_travel_km, passenger_count)) END AS r FROM p
  UNION ALL SELECT 11 AS ia, 6 AS ib, 'dist_travel_km' AS col_a, 'hour' AS col_b, CASE WHEN count(dist_travel_km + hour) >= 2 AND regr_sxx(dist_travel_km, hour) > 0 AND regr_syy(dist_travel_km, hour) > 0 THEN regr_sxy(dist_travel_km, hour) / sqrt(regr_sxx(dist_travel_km, hour) * regr_syy(dist_travel_km, hour)) END AS r FROM p
  UNION ALL SELECT 11 AS ia, 7 AS ib, 'dist_travel_km' AS col_a, 'day' AS col_b, CASE WHEN count(dist_travel_km + day) >= 2 AND regr_sxx(dist_travel_km, day) > 0 AND regr_syy(dist_travel_km, day) > 0 THEN regr_sxy(dist_travel_km, day) / sqrt(regr_sxx(dist_travel_km, day) * regr_syy(dist_travel_km, day)) END AS r FROM p
  UNION ALL SELECT 11 AS ia, 8 AS ib, 'dist_travel_km' AS col_a, 'month' AS col_b, CASE WHEN count(dist_travel_km + month) >= 2 AND regr_sxx(dist_travel_km, month) > 0 AND regr_syy(dist_travel_km, month) > 0 THEN regr_sxy(dist_travel_km, month) / sqrt(regr_sxx(dist_travel_km, month) * regr_syy(dist_travel_km, month)) END AS r FROM p
  UNION ALL SELECT 11 AS ia, 9 AS ib, 'dist_travel_km' AS col_a, 'year' AS col_b, CASE WHEN count(dist_travel_km + year) >= 2 AND regr_sxx(dist_travel_km, year) > 0 AND regr_syy(dist_travel_km, year) > 0 THEN regr_sxy(dist_travel_km, year) / sqrt(regr_sxx(dist_travel_km, year) * regr_syy(dist_travel_km, year)) END AS r FROM p
  UNION ALL SELECT 11 AS ia, 10 AS ib, 'dist_travel_km' AS col_a, 'dayofweek' AS col_b, CASE WHEN count(dist_travel_km + dayofweek) >= 2 AND regr_sxx(dist_travel_km, dayofweek) > 0 AND regr_syy(dist_travel_km, dayofweek) > 0 THEN regr_sxy(dist_travel_km, dayofweek) / sqrt(regr_sxx(dist_travel_km, dayofweek) * regr_syy(dist_travel_km, dayofweek)) END AS r FROM p
  UNION ALL SELECT 11 AS ia, 11 AS ib, 'dist_travel_km' AS col_a, 'dist_travel_km' AS col_b, CASE WHEN regr_sxx(dist_travel_km, dist_travel_km) > 0 THEN 1.0 END AS r FROM p
  UNION ALL SELECT 11 AS ia, 12 AS ib, 'dist_travel_km' AS col_a, 'bearing' AS col_b, CASE WHEN count(dist_travel_km + bearing) >= 2 AND regr_sxx(dist_travel_km, bearing) > 0 AND regr_syy(dist_travel_km, bearing) > 0 THEN regr_sxy(dist_travel_km, bearing) / sqrt(regr_sxx(dist_travel_km, bearing) * regr_syy(dist_travel_km, bearing)) END AS r FROM p
  UNION ALL SELECT 11 AS ia, 13 AS ib, 'dist_travel_km' AS col_a, 'pickup_dist_from_center' AS col_b, CASE WHEN count(dist_travel_km + pickup_dist_from_center) >= 2 AND regr_sxx(dist_travel_km, pickup_dist_from_center) > 0 AND regr_syy(dist_travel_km, pickup_dist_from_center) > 0 THEN regr_sxy(dist_travel_km, pickup_dist_from_center) / sqrt(regr_sxx(dist_travel_km, pickup_dist_from_center) * regr_syy(dist_travel_km, pickup_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 11 AS ia, 14 AS ib, 'dist_travel_km' AS col_a, 'dropoff_dist_from_center' AS col_b, CASE WHEN count(dist_travel_km + dropoff_dist_from_center) >= 2 AND regr_sxx(dist_travel_km, dropoff_dist_from_center) > 0 AND regr_syy(dist_travel_km, dropoff_dist_from_center) > 0 THEN regr_sxy(dist_travel_km, dropoff_dist_from_center) / sqrt(regr_sxx(dist_travel_km, dropoff_dist_from_center) * regr_syy(dist_travel_km, dropoff_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 11 AS ia, 15 AS ib, 'dist_travel_km' AS col_a, 'is_weekend' AS col_b, CASE WHEN count(dist_travel_km + is_weekend) >= 2 AND regr_sxx(dist_travel_km, is_weekend) > 0 AND regr_syy(dist_travel_km, is_weekend) > 0 THEN regr_sxy(dist_travel_km, is_weekend) / sqrt(regr_sxx(dist_travel_km, is_weekend) * regr_syy(dist_travel_km, is_weekend)) END AS r FROM p
  UNION ALL SELECT 11 AS ia, 16 AS ib, 'dist_travel_km' AS col_a, 'is_rush_hour' AS col_b, CASE WHEN count(dist_travel_km + is_rush_hour) >= 2 AND regr_sxx(dist_travel_km, is_rush_hour) > 0 AND regr_syy(dist_travel_km, is_rush_hour) > 0 THEN regr_sxy(dist_travel_km, is_rush_hour) / sqrt(regr_sxx(dist_travel_km, is_rush_hour) * regr_syy(dist_travel_km, is_rush_hour)) END AS r FROM p
  UNION ALL SELECT 12 AS ia, 0 AS ib, 'bearing' AS col_a, 'fare_amount' AS col_b, CASE WHEN count(bearing + fare_amount) >= 2 AND regr_sxx(bearing, fare_amount) > 0 AND regr_syy(bearing, fare_amount) > 0 THEN regr_sxy(bearing, fare_amount) / sqrt(regr_sxx(bearing, fare_amount) * regr_syy(bearing, fare_amount)) END AS r FROM p
  UNION ALL SELECT 12 AS ia, 1 AS ib, 'bearing' AS col_a, 'pickup_longitude' AS col_b, CASE WHEN count(bearing + pickup_longitude) >= 2 AND regr_sxx(bearing, pickup_longitude) > 0 AND regr_syy(bearing, pickup_longitude) > 0 THEN regr_sxy(bearing, pickup_longitude) / sqrt(regr_sxx(bearing, pickup_longitude) * regr_syy(bearing, pickup_longitude)) END AS r FROM p
  UNION ALL SELECT 12 AS ia, 2 AS ib, 'bearing' AS col_a, 'pickup_latitude' AS col_b, CASE WHEN count(bearing + pickup_latitude) >= 2 AND regr_sxx(bearing, pickup_latitude) > 0 AND regr_syy(bearing, pickup_latitude) > 0 THEN regr_sxy(bearing, pickup_latitude) / sqrt(regr_sxx(bearing, pickup_latitude) * regr_syy(bearing, pickup_latitude)) END AS r FROM p
  UNION ALL SELECT 12 AS ia, 3 AS ib, 'bearing' AS col_a, 'dropoff_longitude' AS col_b, CASE WHEN count(bearing + dropoff_longitude) >= 2 AND regr_sxx(bearing, dropoff_longitude) > 0 AND regr_syy(bearing, dropoff_longitude) > 0 THEN regr_sxy(bearing, dropoff_longitude) / sqrt(regr_sxx(bearing, dropoff_longitude) * regr_syy(bearing, dropoff_longitude)) END AS r FROM p
  UNION ALL SELECT 12 AS ia, 4 AS ib, 'bearing' AS col_a, 'dropoff_latitude' AS col_b, CASE WHEN count(bearing + dropoff_latitude) >= 2 AND regr_sxx(bearing, dropoff_latitude) > 0 AND regr_syy(bearing, dropoff_latitude) > 0 THEN regr_sxy(bearing, dropoff_latitude) / sqrt(regr_sxx(bearing, dropoff_latitude) * regr_syy(bearing, dropoff_latitude)) END AS r FROM p
  UNION ALL SELECT 12 AS ia, 5 AS ib, 'bearing' AS col_a, 'passenger_count' AS col_b, CASE WHEN count(bearing + passenger_count) >= 2 AND regr_sxx(bearing, passenger_count) > 0 AND regr_syy(bearing, passenger_count) > 0 THEN regr_sxy(bearing, passenger_count) / sqrt(regr_sxx(bearing, passenger_count) * regr_syy(bearing, passenger_count)) END AS r FROM p
  UNION ALL SELECT 12 AS ia, 6 AS ib, 'bearing' AS col_a, 'hour' AS col_b, CASE WHEN count(bearing + hour) >= 2 AND regr_sxx(bearing, hour) > 0 AND regr_syy(bearing, hour) > 0 THEN regr_sxy(bearing, hour) / sqrt(regr_sxx(bearing, hour) * regr_syy(bearing, hour)) END AS r FROM p
  UNION ALL SELECT 12 AS ia, 7 AS ib, 'bearing' AS col_a, 'day' AS col_b, CASE WHEN count(bearing + day) >= 2 AND regr_sxx(bearing, day) > 0 AND regr_syy(bearing, day) > 0 THEN regr_sxy(bearing, day) / sqrt(regr_sxx(bearing, day) * regr_syy(bearing, day)) END AS r FROM p
  UNION ALL SELECT 12 AS ia, 8 AS ib, 'bearing' AS col_a, 'month' AS col_b, CASE WHEN count(bearing + month) >= 2 AND regr_sxx(bearing, month) > 0 AND regr_syy(bearing, month) > 0 THEN regr_sxy(bearing, month) / sqrt(regr_sxx(bearing, month) * regr_syy(bearing, month)) END AS r FROM p
  UNION ALL SELECT 12 AS ia, 9 AS ib, 'bearing' AS col_a, 'year' AS col_b, CASE WHEN count(bearing + year) >= 2 AND regr_sxx(bearing, year) > 0 AND regr_syy(bearing, year) > 0 THEN regr_sxy(bearing, year) / sqrt(regr_sxx(bearing, year) * regr_syy(bearing, year)) END AS r FROM p
  UNION ALL SELECT 12 AS ia, 10 AS ib, 'bearing' AS col_a, 'dayofweek' AS col_b, CASE WHEN count(bearing + dayofweek) >= 2 AND regr_sxx(bearing, dayofweek) > 0 AND regr_syy(bearing, dayofweek) > 0 THEN regr_sxy(bearing, dayofweek) / sqrt(regr_sxx(bearing, dayofweek) * regr_syy(bearing, dayofweek)) END AS r FROM p
  UNION ALL SELECT 12 AS ia, 11 AS ib, 'bearing' AS col_a, 'dist_travel_km' AS col_b, CASE WHEN count(bearing + dist_travel_km) >= 2 AND regr_sxx(bearing, dist_travel_km) > 0 AND regr_syy(bearing, dist_travel_km) > 0 THEN regr_sxy(bearing, dist_travel_km) / sqrt(regr_sxx(bearing, dist_travel_km) * regr_syy(bearing, dist_travel_km)) END AS r FROM p
  UNION ALL SELECT 12 AS ia, 12 AS ib, 'bearing' AS col_a, 'bearing' AS col_b, CASE WHEN regr_sxx(bearing, bearing) > 0 THEN 1.0 END AS r FROM p
  UNION ALL SELECT 12 AS ia, 13 AS ib, 'bearing' AS col_a, 'pickup_dist_from_center' AS col_b, CASE WHEN count(bearing + pickup_dist_from_center) >= 2 AND regr_sxx(bearing, pickup_dist_from_center) > 0 AND regr_syy(bearing, pickup_dist_from_center) > 0 THEN regr_sxy(bearing, pickup_dist_from_center) / sqrt(regr_sxx(bearing, pickup_dist_from_center) * regr_syy(bearing, pickup_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 12 AS ia, 14 AS ib, 'bearing' AS col_a, 'dropoff_dist_from_center' AS col_b, CASE WHEN count(bearing + dropoff_dist_from_center) >= 2 AND regr_sxx(bearing, dropoff_dist_from_center) > 0 AND regr_syy(bearing, dropoff_dist_from_center) > 0 THEN regr_sxy(bearing, dropoff_dist_from_center) / sqrt(regr_sxx(bearing, dropoff_dist_from_center) * regr_syy(bearing, dropoff_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 12 AS ia, 15 AS ib, 'bearing' AS col_a, 'is_weekend' AS col_b, CASE WHEN count(bearing + is_weekend) >= 2 AND regr_sxx(bearing, is_weekend) > 0 AND regr_syy(bearing, is_weekend) > 0 THEN regr_sxy(bearing, is_weekend) / sqrt(regr_sxx(bearing, is_weekend) * regr_syy(bearing, is_weekend)) END AS r FROM p
  UNION ALL SELECT 12 AS ia, 16 AS ib, 'bearing' AS col_a, 'is_rush_hour' AS col_b, CASE WHEN count(bearing + is_rush_hour) >= 2 AND regr_sxx(bearing, is_rush_hour) > 0 AND regr_syy(bearing, is_rush_hour) > 0 THEN regr_sxy(bearing, is_rush_hour) / sqrt(regr_sxx(bearing, is_rush_hour) * regr_syy(bearing, is_rush_hour)) END AS r FROM p
  UNION ALL SELECT 13 AS ia, 0 AS ib, 'pickup_dist_from_center' AS col_a, 'fare_amount' AS col_b, CASE WHEN count(pickup_dist_from_center + fare_amount) >= 2 AND regr_sxx(pickup_dist_from_center, fare_amount) > 0 AND regr_syy(pickup_dist_from_center, fare_amount) > 0 THEN regr_sxy(pickup_dist_from_center, fare_amount) / sqrt(regr_sxx(pickup_dist_from_center, fare_amount) * regr_syy(pickup_dist_from_center, fare_amount)) END AS r FROM p
  UNION ALL SELECT 13 AS ia, 1 AS ib, 'pickup_dist_from_center' AS col_a, 'pickup_longitude' AS col_b, CASE WHEN count(pickup_dist_from_center + pickup_longitude) >= 2 AND regr_sxx(pickup_dist_from_center, pickup_longitude) > 0 AND regr_syy(pickup_dist_from_center, pickup_longitude) > 0 THEN regr_sxy(pickup_dist_from_center, pickup_longitude) / sqrt(regr_sxx(pickup_dist_from_center, pickup_longitude) * regr_syy(pickup_dist_from_center, pickup_longitude)) END AS r FROM p
  UNION ALL SELECT 13 AS ia, 2 AS ib, 'pickup_dist_from_center' AS col_a, 'pickup_latitude' AS col_b, CASE WHEN count(pickup_dist_from_center + pickup_latitude) >= 2 AND regr_sxx(pickup_dist_from_center, pickup_latitude) > 0 AND regr_syy(pickup_dist_from_center, pickup_latitude) > 0 THEN regr_sxy(pickup_dist_from_center, pickup_latitude) / sqrt(regr_sxx(pickup_dist_from_center, pickup_latitude) * regr_syy(pickup_dist_from_center, pickup_latitude)) END AS r FROM p
  UNION ALL SELECT 13 AS ia, 3 AS ib, 'pickup_dist_from_center' AS col_a, 'dropoff_longitude' AS col_b, CASE WHEN count(pickup_dist_from_center + dropoff_longitude) >= 2 AND regr_sxx(pickup_dist_from_center, dropoff_longitude) > 0 AND regr_syy(pickup_dist_from_center, dropoff_longitude) > 0 THEN regr_sxy(pickup_dist_from_center, dropoff_longitude) / sqrt(regr_sxx(pickup_dist_from_center, dropoff_longitude) * regr_syy(pickup_dist_from_center, dropoff_longitude)) END AS r FROM p
  UNION ALL SELECT 13 AS ia, 4 AS ib, 'pickup_dist_from_center' AS col_a, 'dropoff_latitude' AS col_b, CASE WHEN count(pickup_dist_from_center + dropoff_latitude) >= 2 AND regr_sxx(pickup_dist_from_center, dropoff_latitude) > 0 AND regr_syy(pickup_dist_from_center, dropoff_latitude) > 0 THEN regr_sxy(pickup_dist_from_center, dropoff_latitude) / sqrt(regr_sxx(pickup_dist_from_center, dropoff_latitude) * regr_syy(pickup_dist_from_center, dropoff_latitude)) END AS r FROM p
  UNION ALL SELECT 13 AS ia, 5 AS ib, 'pickup_dist_from_center' AS col_a, 'passenger_count' AS col_b, CASE WHEN count(pickup_dist_from_center + passenger_count) >= 2 AND regr_sxx(pickup_dist_from_center, passenger_count) > 0 AND regr_syy(pickup_dist_from_center, passenger_count) > 0 THEN regr_sxy(pickup_dist_from_center, passenger_count) / sqrt(regr_sxx(pickup_dist_from_center, passenger_count) * regr_syy(pickup_dist_from_center, passenger_count)) END AS r FROM p
  UNION ALL SELECT 13 AS ia, 6 AS ib, 'pickup_dist_from_center' AS col_a, 'hour' AS col_b, CASE WHEN count(pickup_dist_from_center + hour) >= 2 AND regr_sxx(pickup_dist_from_center, hour) > 0 AND regr_syy(pickup_dist_from_center, hour) > 0 THEN regr_sxy(pickup_dist_from_center, hour) / sqrt(regr_sxx(pickup_dist_from_center, hour) * regr_syy(pickup_dist_from_center, hour)) END AS r FROM p
  UNION ALL SELECT 13 AS ia, 7 AS ib, 'pickup_dist_from_center' AS col_a, 'day' AS col_b, CASE WHEN count(pickup_dist_from_center + day) >= 2 AND regr_sxx(pickup_dist_from_center, day) > 0 AND regr_syy(pickup_dist_from_center, day) > 0 THEN regr_sxy(pickup_dist_from_center, day) / sqrt(regr_sxx(pickup_dist_from_center, day) * regr_syy(pickup_dist_from_center, day)) END AS r FROM p
  UNION ALL SELECT 13 AS ia, 8 AS ib, 'pickup_dist_from_center' AS col_a, 'month' AS col_b, CASE WHEN count(pickup_dist_from_center + month) >= 2 AND regr_sxx(pickup_dist_from_center, month) > 0 AND regr_syy(pickup_dist_from_center, month) > 0 THEN regr_sxy(pickup_dist_from_center, month) / sqrt(regr_sxx(pickup_dist_from_center, month) * regr_syy(pickup_dist_from_center, month)) END AS r FROM p
  UNION ALL SELECT 13 AS ia, 9 AS ib, 'pickup_dist_from_center' AS col_a, 'year' AS col_b, CASE WHEN count(pickup_dist_from_center + year) >= 2 AND regr_sxx(pickup_dist_from_center, year) > 0 AND regr_syy(pickup_dist_from_center, year) > 0 THEN regr_sxy(pickup_dist_from_center, year) / sqrt(regr_sxx(pickup_dist_from_center, year) * regr_syy(pickup_dist_from_center, year)) END AS r FROM p
  UNION ALL SELECT 13 AS ia, 10 AS ib, 'pickup_dist_from_center' AS col_a, 'dayofweek' AS col_b, CASE WHEN count(pickup_dist_from_center + dayofweek) >= 2 AND regr_sxx(pickup_dist_from_center, dayofweek) > 0 AND regr_syy(pickup_dist_from_center, dayofweek) > 0 THEN regr_sxy(pickup_dist_from_center, dayofweek) / sqrt(regr_sxx(pickup_dist_from_center, dayofweek) * regr_syy(pickup_dist_from_center, dayofweek)) END AS r FROM p
  UNION ALL SELECT 13 AS ia, 11 AS ib, 'pickup_dist_from_center' AS col_a, 'dist_travel_km' AS col_b, CASE WHEN count(pickup_dist_from_center + dist_travel_km) >= 2 AND regr_sxx(pickup_dist_from_center, dist_travel_km) > 0 AND regr_syy(pickup_dist_from_center, dist_travel_km) > 0 THEN regr_sxy(pickup_dist_from_center, dist_travel_km) / sqrt(regr_sxx(pickup_dist_from_center, dist_travel_km) * regr_syy(pickup_dist_from_center, dist_travel_km)) END AS r FROM p
  UNION ALL SELECT 13 AS ia, 12 AS ib, 'pickup_dist_from_center' AS col_a, 'bearing' AS col_b, CASE WHEN count(pickup_dist_from_center + bearing) >= 2 AND regr_sxx(pickup_dist_from_center, bearing) > 0 AND regr_syy(pickup_dist_from_center, bearing) > 0 THEN regr_sxy(pickup_dist_from_center, bearing) / sqrt(regr_sxx(pickup_dist_from_center, bearing) * regr_syy(pickup_dist_from_center, bearing)) END AS r FROM p
  UNION ALL SELECT 13 AS ia, 13 AS ib, 'pickup_dist_from_center' AS col_a, 'pickup_dist_from_center' AS col_b, CASE WHEN regr_sxx(pickup_dist_from_center, pickup_dist_from_center) > 0 THEN 1.0 END AS r FROM p
  UNION ALL SELECT 13 AS ia, 14 AS ib, 'pickup_dist_from_center' AS col_a, 'dropoff_dist_from_center' AS col_b, CASE WHEN count(pickup_dist_from_center + dropoff_dist_from_center) >= 2 AND regr_sxx(pickup_dist_from_center, dropoff_dist_from_center) > 0 AND regr_syy(pickup_dist_from_center, dropoff_dist_from_center) > 0 THEN regr_sxy(pickup_dist_from_center, dropoff_dist_from_center) / sqrt(regr_sxx(pickup_dist_from_center, dropoff_dist_from_center) * regr_syy(pickup_dist_from_center, dropoff_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 13 AS ia, 15 AS ib, 'pickup_dist_from_center' AS col_a, 'is_weekend' AS col_b, CASE WHEN count(pickup_dist_from_center + is_weekend) >= 2 AND regr_sxx(pickup_dist_from_center, is_weekend) > 0 AND regr_syy(pickup_dist_from_center, is_weekend) > 0 THEN regr_sxy(pickup_dist_from_center, is_weekend) / sqrt(regr_sxx(pickup_dist_from_center, is_weekend) * regr_syy(pickup_dist_from_center, is_weekend)) END AS r FROM p
  UNION ALL SELECT 13 AS ia, 16 AS ib, 'pickup_dist_from_center' AS col_a, 'is_rush_hour' AS col_b, CASE WHEN count(pickup_dist_from_center + is_rush_hour) >= 2 AND regr_sxx(pickup_dist_from_center, is_rush_hour) > 0 AND regr_syy(pickup_dist_from_center, is_rush_hour) > 0 THEN regr_sxy(pickup_dist_from_center, is_rush_hour) / sqrt(regr_sxx(pickup_dist_from_center, is_rush_hour) * regr_syy(pickup_dist_from_center, is_rush_hour)) END AS r FROM p
  UNION ALL SELECT 14 AS ia, 0 AS ib, 'dropoff_dist_from_center' AS col_a, 'fare_amount' AS col_b, CASE WHEN count(dropoff_dist_from_center + fare_amount) >= 2 AND regr_sxx(dropoff_dist_from_center, fare_amount) > 0 AND regr_syy(dropoff_dist_from_center, fare_amount) > 0 THEN regr_sxy(dropoff_dist_from_center, fare_amount) / sqrt(regr_sxx(dropoff_dist_from_center, fare_amount) * regr_syy(dropoff_dist_from_center, fare_amount)) END AS r FROM p
  UNION ALL SELECT 14 AS ia, 1 AS ib, 'dropoff_dist_from_center' AS col_a, 'pickup_longitude' AS col_b, CASE WHEN count(dropoff_dist_from_center + pickup_longitude) >= 2 AND regr_sxx(dropoff_dist_from_center, pickup_longitude) > 0 AND regr_syy(dropoff_dist_from_center, pickup_longitude) > 0 THEN regr_sxy(dropoff_dist_from_center, pickup_longitude) / sqrt(regr_sxx(dropoff_dist_from_center, pickup_longitude) * regr_syy(dropoff_dist_from_center, pickup_longitude)) END AS r FROM p
  UNION ALL SELECT 14 AS ia, 2 AS ib, 'dropoff_dist_from_center' AS col_a, 'pickup_latitude' AS col_b, CASE WHEN count(dropoff_dist_from_center + pickup_latitude) >= 2 AND regr_sxx(dropoff_dist_from_center, pickup_latitude) > 0 AND regr_syy(dropoff_dist_from_center, pickup_latitude) > 0 THEN regr_sxy(dropoff_dist_from_center, pickup_latitude) / sqrt(regr_sxx(dropoff_dist_from_center, pickup_latitude) * regr_syy(dropoff_dist_from_center, pickup_latitude)) END AS r FROM p
  UNION ALL SELECT 14 AS ia, 3 AS ib, 'dropoff_dist_from_center' AS col_a, 'dropoff_longitude' AS col_b, CASE WHEN count(dropoff_dist_from_center + dropoff_longitude) >= 2 AND regr_sxx(dropoff_dist_from_center, dropoff_longitude) > 0 AND regr_syy(dropoff_dist_from_center, dropoff_longitude) > 0 THEN regr_sxy(dropoff_dist_from_center, dropoff_longitude) / sqrt(regr_sxx(dropoff_dist_from_center, dropoff_longitude) * regr_syy(dropoff_dist_from_center, dropoff_longitude)) END AS r FROM p
  UNION ALL SELECT 14 AS ia, 4 AS ib, 'dropoff_dist_from_center' AS col_a, 'dropoff_latitude' AS col_b, CASE WHEN count(dropoff_dist_from_center + dropoff_latitude) >= 2 AND regr_sxx(dropoff_dist_from_center, dropoff_latitude) > 0 AND regr_syy(dropoff_dist_from_center, dropoff_latitude) > 0 THEN regr_sxy(dropoff_dist_from_center, dropoff_latitude) / sqrt(regr_sxx(dropoff_dist_from_center, dropoff_latitude) * regr_syy(dropoff_dist_from_center, dropoff_latitude)) END AS r FROM p
  UNION ALL SELECT 14 AS ia, 5 AS ib, 'dropoff_dist_from_center' AS col_a, 'passenger_count' AS col_b, CASE WHEN count(dropoff_dist_from_center + passenger_count) >= 2 AND regr_sxx(dropoff_dist_from_center, passenger_count) > 0 AND regr_syy(dropoff_dist_from_center, passenger_count) > 0 THEN regr_sxy(dropoff_dist_from_center, passenger_count) / sqrt(regr_sxx(dropoff_dist_from_center, passenger_count) * regr_syy(dropoff_dist_from_center, passenger_count)) END AS r FROM p
  UNION ALL SELECT 14 AS ia, 6 AS ib, 'dropoff_dist_from_center' AS col_a, 'hour' AS col_b, CASE WHEN count(dropoff_dist_from_center + hour) >= 2 AND regr_sxx(dropoff_dist_from_center, hour) > 0 AND regr_syy(dropoff_dist_from_center, hour) > 0 THEN regr_sxy(dropoff_dist_from_center, hour) / sqrt(regr_sxx(dropoff_dist_from_center, hour) * regr_syy(dropoff_dist_from_center, hour)) END AS r FROM p
  UNION ALL SELECT 14 AS ia, 7 AS ib, 'dropoff_dist_from_center' AS col_a, 'day' AS col_b, CASE WHEN count(dropoff_dist_from_center + day) >= 2 AND regr_sxx(dropoff_dist_from_center, day) > 0 AND regr_syy(dropoff_dist_from_center, day) > 0 THEN regr_sxy(dropoff_dist_from_center, day) / sqrt(regr_sxx(dropoff_dist_from_center, day) * regr_syy(dropoff_dist_from_center, day)) END AS r FROM p
  UNION ALL SELECT 14 AS ia, 8 AS ib, 'dropoff_dist_from_center' AS col_a, 'month' AS col_b, CASE WHEN count(dropoff_dist_from_center + month) >= 2 AND regr_sxx(dropoff_dist_from_center, month) > 0 AND regr_syy(dropoff_dist_from_center, month) > 0 THEN regr_sxy(dropoff_dist_from_center, month) / sqrt(regr_sxx(dropoff_dist_from_center, month) * regr_syy(dropoff_dist_from_center, month)) END AS r FROM p
  UNION ALL SELECT 14 AS ia, 9 AS ib, 'dropoff_dist_from_center' AS col_a, 'year' AS col_b, CASE WHEN count(dropoff_dist_from_center + year) >= 2 AND regr_sxx(dropoff_dist_from_center, year) > 0 AND regr_syy(dropoff_dist_from_center, year) > 0 THEN regr_sxy(dropoff_dist_from_center, year) / sqrt(regr_sxx(dropoff_dist_from_center, year) * regr_syy(dropoff_dist_from_center, year)) END AS r FROM p
  UNION ALL SELECT 14 AS ia, 10 AS ib, 'dropoff_dist_from_center' AS col_a, 'dayofweek' AS col_b, CASE WHEN count(dropoff_dist_from_center + dayofweek) >= 2 AND regr_sxx(dropoff_dist_from_center, dayofweek) > 0 AND regr_syy(dropoff_dist_from_center, dayofweek) > 0 THEN regr_sxy(dropoff_dist_from_center, dayofweek) / sqrt(regr_sxx(dropoff_dist_from_center, dayofweek) * regr_syy(dropoff_dist_from_center, dayofweek)) END AS r FROM p
  UNION ALL SELECT 14 AS ia, 11 AS ib, 'dropoff_dist_from_center' AS col_a, 'dist_travel_km' AS col_b, CASE WHEN count(dropoff_dist_from_center + dist_travel_km) >= 2 AND regr_sxx(dropoff_dist_from_center, dist_travel_km) > 0 AND regr_syy(dropoff_dist_from_center, dist_travel_km) > 0 THEN regr_sxy(dropoff_dist_from_center, dist_travel_km) / sqrt(regr_sxx(dropoff_dist_from_center, dist_travel_km) * regr_syy(dropoff_dist_from_center, dist_travel_km)) END AS r FROM p
  UNION ALL SELECT 14 AS ia, 12 AS ib, 'dropoff_dist_from_center' AS col_a, 'bearing' AS col_b, CASE WHEN count(dropoff_dist_from_center + bearing) >= 2 AND regr_sxx(dropoff_dist_from_center, bearing) > 0 AND regr_syy(dropoff_dist_from_center, bearing) > 0 THEN regr_sxy(dropoff_dist_from_center, bearing) / sqrt(regr_sxx(dropoff_dist_from_center, bearing) * regr_syy(dropoff_dist_from_center, bearing)) END AS r FROM p
  UNION ALL SELECT 14 AS ia, 13 AS ib, 'dropoff_dist_from_center' AS col_a, 'pickup_dist_from_center' AS col_b, CASE WHEN count(dropoff_dist_from_center + pickup_dist_from_center) >= 2 AND regr_sxx(dropoff_dist_from_center, pickup_dist_from_center) > 0 AND regr_syy(dropoff_dist_from_center, pickup_dist_from_center) > 0 THEN regr_sxy(dropoff_dist_from_center, pickup_dist_from_center) / sqrt(regr_sxx(dropoff_dist_from_center, pickup_dist_from_center) * regr_syy(dropoff_dist_from_center, pickup_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 14 AS ia, 14 AS ib, 'dropoff_dist_from_center' AS col_a, 'dropoff_dist_from_center' AS col_b, CASE WHEN regr_sxx(dropoff_dist_from_center, dropoff_dist_from_center) > 0 THEN 1.0 END AS r FROM p
  UNION ALL SELECT 14 AS ia, 15 AS ib, 'dropoff_dist_from_center' AS col_a, 'is_weekend' AS col_b, CASE WHEN count(dropoff_dist_from_center + is_weekend) >= 2 AND regr_sxx(dropoff_dist_from_center, is_weekend) > 0 AND regr_syy(dropoff_dist_from_center, is_weekend) > 0 THEN regr_sxy(dropoff_dist_from_center, is_weekend) / sqrt(regr_sxx(dropoff_dist_from_center, is_weekend) * regr_syy(dropoff_dist_from_center, is_weekend)) END AS r FROM p
  UNION ALL SELECT 14 AS ia, 16 AS ib, 'dropoff_dist_from_center' AS col_a, 'is_rush_hour' AS col_b, CASE WHEN count(dropoff_dist_from_center + is_rush_hour) >= 2 AND regr_sxx(dropoff_dist_from_center, is_rush_hour) > 0 AND regr_syy(dropoff_dist_from_center, is_rush_hour) > 0 THEN regr_sxy(dropoff_dist_from_center, is_rush_hour) / sqrt(regr_sxx(dropoff_dist_from_center, is_rush_hour) * regr_syy(dropoff_dist_from_center, is_rush_hour)) END AS r FROM p
  UNION ALL SELECT 15 AS ia, 0 AS ib, 'is_weekend' AS col_a, 'fare_amount' AS col_b, CASE WHEN count(is_weekend + fare_amount) >= 2 AND regr_sxx(is_weekend, fare_amount) > 0 AND regr_syy(is_weekend, fare_amount) > 0 THEN regr_sxy(is_weekend, fare_amount) / sqrt(regr_sxx(is_weekend, fare_amount) * regr_syy(is_weekend, fare_amount)) END AS r FROM p
  UNION ALL SELECT 15 AS ia, 1 AS ib, 'is_weekend' AS col_a, 'pickup_longitude' AS col_b, CASE WHEN count(is_weekend + pickup_longitude) >= 2 AND regr_sxx(is_weekend, pickup_longitude) > 0 AND regr_syy(is_weekend, pickup_longitude) > 0 THEN regr_sxy(is_weekend, pickup_longitude) / sqrt(regr_sxx(is_weekend, pickup_longitude) * regr_syy(is_weekend, pickup_longitude)) END AS r FROM p
  UNION ALL SELECT 15 AS ia, 2 AS ib, 'is_weekend' AS col_a, 'pickup_latitude' AS col_b, CASE WHEN count(is_weekend + pickup_latitude) >= 2 AND regr_sxx(is_weekend, pickup_latitude) > 0 AND regr_syy(is_weekend, pickup_latitude) > 0 THEN regr_sxy(is_weekend, pickup_latitude) / sqrt(regr_sxx(is_weekend, pickup_latitude) * regr_syy(is_weekend, pickup_latitude)) END AS r FROM p
  UNION ALL SELECT 15 AS ia, 3 AS ib, 'is_weekend' AS col_a, 'dropoff_longitude' AS col_b, CASE WHEN count(is_weekend + dropoff_longitude) >= 2 AND regr_sxx(is_weekend, dropoff_longitude) > 0 AND regr_syy(is_weekend, dropoff_longitude) > 0 THEN regr_sxy(is_weekend, dropoff_longitude) / sqrt(regr_sxx(is_weekend, dropoff_longitude) * regr_syy(is_weekend, dropoff_longitude)) END AS r FROM p
  UNION ALL SELECT 15 AS ia, 4 AS ib, 'is_weekend' AS col_a, 'dropoff_latitude' AS col_b, CASE WHEN count(is_weekend + dropoff_latitude) >= 2 AND regr_sxx(is_weekend, dropoff_latitude) > 0 AND regr_syy(is_weekend, dropoff_latitude) > 0 THEN regr_sxy(is_weekend, dropoff_latitude) / sqrt(regr_sxx(is_weekend, dropoff_latitude) * regr_syy(is_weekend, dropoff_latitude)) END AS r FROM p
  UNION ALL SELECT 15 AS ia, 5 AS ib, 'is_weekend' AS col_a, 'passenger_count' AS col_b, CASE WHEN count(is_weekend + passenger_count) >= 2 AND regr_sxx(is_weekend, passenger_count) > 0 AND regr_syy(is_weekend, passenger_count) > 0 THEN regr_sxy(is_weekend, passenger_count) / sqrt(regr_sxx(is_weekend, passenger_count) * regr_syy(is_weekend, passenger_count)) END AS r FROM p
  UNION ALL SELECT 15 AS ia, 6 AS ib, 'is_weekend' AS col_a, 'hour' AS col_b, CASE WHEN count(is_weekend + hour) >= 2 AND regr_sxx(is_weekend, hour) > 0 AND regr_syy(is_weekend, hour) > 0 THEN regr_sxy(is_weekend, hour) / sqrt(regr_sxx(is_weekend, hour) * regr_syy(is_weekend, hour)) END AS r FROM p
  UNION ALL SELECT 15 AS ia, 7 AS ib, 'is_weekend' AS col_a, 'day' AS col_b, CASE WHEN count(is_weekend + day) >= 2 AND regr_sxx(is_weekend, day) > 0 AND regr_syy(is_weekend, day) > 0 THEN regr_sxy(is_weekend, day) / sqrt(regr_sxx(is_weekend, day) * regr_syy(is_weekend, day)) END AS r FROM p
  UNION ALL SELECT 15 AS ia, 8 AS ib, 'is_weekend' AS col_a, 'month' AS col_b, CASE WHEN count(is_weekend + month) >= 2 AND regr_sxx(is_weekend, month) > 0 AND regr_syy(is_weekend, month) > 0 THEN regr_sxy(is_weekend, month) / sqrt(regr_sxx(is_weekend, month) * regr_syy(is_weekend, month)) END AS r FROM p
  UNION ALL SELECT 15 AS ia, 9 AS ib, 'is_weekend' AS col_a, 'year' AS col_b, CASE WHEN count(is_weekend + year) >= 2 AND regr_sxx(is_weekend, year) > 0 AND regr_syy(is_weekend, year) > 0 THEN regr_sxy(is_weekend, year) / sqrt(regr_sxx(is_weekend, year) * regr_syy(is_weekend, year)) END AS r FROM p
  UNION ALL SELECT 15 AS ia, 10 AS ib, 'is_weekend' AS col_a, 'dayofweek' AS col_b, CASE WHEN count(is_weekend + dayofweek) >= 2 AND regr_sxx(is_weekend, dayofweek) > 0 AND regr_syy(is_weekend, dayofweek) > 0 THEN regr_sxy(is_weekend, dayofweek) / sqrt(regr_sxx(is_weekend, dayofweek) * regr_syy(is_weekend, dayofweek)) END AS r FROM p
  UNION ALL SELECT 15 AS ia, 11 AS ib, 'is_weekend' AS col_a, 'dist_travel_km' AS col_b, CASE WHEN count(is_weekend + dist_travel_km) >= 2 AND regr_sxx(is_weekend, dist_travel_km) > 0 AND regr_syy(is_weekend, dist_travel_km) > 0 THEN regr_sxy(is_weekend, dist_travel_km) / sqrt(regr_sxx(is_weekend, dist_travel_km) * regr_syy(is_weekend, dist_travel_km)) END AS r FROM p
  UNION ALL SELECT 15 AS ia, 12 AS ib, 'is_weekend' AS col_a, 'bearing' AS col_b, CASE WHEN count(is_weekend + bearing) >= 2 AND regr_sxx(is_weekend, bearing) > 0 AND regr_syy(is_weekend, bearing) > 0 THEN regr_sxy(is_weekend, bearing) / sqrt(regr_sxx(is_weekend, bearing) * regr_syy(is_weekend, bearing)) END AS r FROM p
  UNION ALL SELECT 15 AS ia, 13 AS ib, 'is_weekend' AS col_a, 'pickup_dist_from_center' AS col_b, CASE WHEN count(is_weekend + pickup_dist_from_center) >= 2 AND regr_sxx(is_weekend, pickup_dist_from_center) > 0 AND regr_syy(is_weekend, pickup_dist_from_center) > 0 THEN regr_sxy(is_weekend, pickup_dist_from_center) / sqrt(regr_sxx(is_weekend, pickup_dist_from_center) * regr_syy(is_weekend, pickup_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 15 AS ia, 14 AS ib, 'is_weekend' AS col_a, 'dropoff_dist_from_center' AS col_b, CASE WHEN count(is_weekend + dropoff_dist_from_center) >= 2 AND regr_sxx(is_weekend, dropoff_dist_from_center) > 0 AND regr_syy(is_weekend, dropoff_dist_from_center) > 0 THEN regr_sxy(is_weekend, dropoff_dist_from_center) / sqrt(regr_sxx(is_weekend, dropoff_dist_from_center) * regr_syy(is_weekend, dropoff_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 15 AS ia, 15 AS ib, 'is_weekend' AS col_a, 'is_weekend' AS col_b, CASE WHEN regr_sxx(is_weekend, is_weekend) > 0 THEN 1.0 END AS r FROM p
  UNION ALL SELECT 15 AS ia, 16 AS ib, 'is_weekend' AS col_a, 'is_rush_hour' AS col_b, CASE WHEN count(is_weekend + is_rush_hour) >= 2 AND regr_sxx(is_weekend, is_rush_hour) > 0 AND regr_syy(is_weekend, is_rush_hour) > 0 THEN regr_sxy(is_weekend, is_rush_hour) / sqrt(regr_sxx(is_weekend, is_rush_hour) * regr_syy(is_weekend, is_rush_hour)) END AS r FROM p
  UNION ALL SELECT 16 AS ia, 0 AS ib, 'is_rush_hour' AS col_a, 'fare_amount' AS col_b, CASE WHEN count(is_rush_hour + fare_amount) >= 2 AND regr_sxx(is_rush_hour, fare_amount) > 0 AND regr_syy(is_rush_hour, fare_amount) > 0 THEN regr_sxy(is_rush_hour, fare_amount) / sqrt(regr_sxx(is_rush_hour, fare_amount) * regr_syy(is_rush_hour, fare_amount)) END AS r FROM p
  UNION ALL SELECT 16 AS ia, 1 AS ib, 'is_rush_hour' AS col_a, 'pickup_longitude' AS col_b, CASE WHEN count(is_rush_hour + pickup_longitude) >= 2 AND regr_sxx(is_rush_hour, pickup_longitude) > 0 AND regr_syy(is_rush_hour, pickup_longitude) > 0 THEN regr_sxy(is_rush_hour, pickup_longitude) / sqrt(regr_sxx(is_rush_hour, pickup_longitude) * regr_syy(is_rush_hour, pickup_longitude)) END AS r FROM p
  UNION ALL SELECT 16 AS ia, 2 AS ib, 'is_rush_hour' AS col_a, 'pickup_latitude' AS col_b, CASE WHEN count(is_rush_hour + pickup_latitude) >= 2 AND regr_sxx(is_rush_hour, pickup_latitude) > 0 AND regr_syy(is_rush_hour, pickup_latitude) > 0 THEN regr_sxy(is_rush_hour, pickup_latitude) / sqrt(regr_sxx(is_rush_hour, pickup_latitude) * regr_syy(is_rush_hour, pickup_latitude)) END AS r FROM p
  UNION ALL SELECT 16 AS ia, 3 AS ib, 'is_rush_hour' AS col_a, 'dropoff_longitude' AS col_b, CASE WHEN count(is_rush_hour + dropoff_longitude) >= 2 AND regr_sxx(is_rush_hour, dropoff_longitude) > 0 AND regr_syy(is_rush_hour, dropoff_longitude) > 0 THEN regr_sxy(is_rush_hour, dropoff_longitude) / sqrt(regr_sxx(is_rush_hour, dropoff_longitude) * regr_syy(is_rush_hour, dropoff_longitude)) END AS r FROM p
  UNION ALL SELECT 16 AS ia, 4 AS ib, 'is_rush_hour' AS col_a, 'dropoff_latitude' AS col_b, CASE WHEN count(is_rush_hour + dropoff_latitude) >= 2 AND regr_sxx(is_rush_hour, dropoff_latitude) > 0 AND regr_syy(is_rush_hour, dropoff_latitude) > 0 THEN regr_sxy(is_rush_hour, dropoff_latitude) / sqrt(regr_sxx(is_rush_hour, dropoff_latitude) * regr_syy(is_rush_hour, dropoff_latitude)) END AS r FROM p
  UNION ALL SELECT 16 AS ia, 5 AS ib, 'is_rush_hour' AS col_a, 'passenger_count' AS col_b, CASE WHEN count(is_rush_hour + passenger_count) >= 2 AND regr_sxx(is_rush_hour, passenger_count) > 0 AND regr_syy(is_rush_hour, passenger_count) > 0 THEN regr_sxy(is_rush_hour, passenger_count) / sqrt(regr_sxx(is_rush_hour, passenger_count) * regr_syy(is_rush_hour, passenger_count)) END AS r FROM p
  UNION ALL SELECT 16 AS ia, 6 AS ib, 'is_rush_hour' AS col_a, 'hour' AS col_b, CASE WHEN count(is_rush_hour + hour) >= 2 AND regr_sxx(is_rush_hour, hour) > 0 AND regr_syy(is_rush_hour, hour) > 0 THEN regr_sxy(is_rush_hour, hour) / sqrt(regr_sxx(is_rush_hour, hour) * regr_syy(is_rush_hour, hour)) END AS r FROM p
  UNION ALL SELECT 16 AS ia, 7 AS ib, 'is_rush_hour' AS col_a, 'day' AS col_b, CASE WHEN count(is_rush_hour + day) >= 2 AND regr_sxx(is_rush_hour, day) > 0 AND regr_syy(is_rush_hour, day) > 0 THEN regr_sxy(is_rush_hour, day) / sqrt(regr_sxx(is_rush_hour, day) * regr_syy(is_rush_hour, day)) END AS r FROM p
  UNION ALL SELECT 16 AS ia, 8 AS ib, 'is_rush_hour' AS col_a, 'month' AS col_b, CASE WHEN count(is_rush_hour + month) >= 2 AND regr_sxx(is_rush_hour, month) > 0 AND regr_syy(is_rush_hour, month) > 0 THEN regr_sxy(is_rush_hour, month) / sqrt(regr_sxx(is_rush_hour, month) * regr_syy(is_rush_hour, month)) END AS r FROM p
  UNION ALL SELECT 16 AS ia, 9 AS ib, 'is_rush_hour' AS col_a, 'year' AS col_b, CASE WHEN count(is_rush_hour + year) >= 2 AND regr_sxx(is_rush_hour, year) > 0 AND regr_syy(is_rush_hour, year) > 0 THEN regr_sxy(is_rush_hour, year) / sqrt(regr_sxx(is_rush_hour, year) * regr_syy(is_rush_hour, year)) END AS r FROM p
  UNION ALL SELECT 16 AS ia, 10 AS ib, 'is_rush_hour' AS col_a, 'dayofweek' AS col_b, CASE WHEN count(is_rush_hour + dayofweek) >= 2 AND regr_sxx(is_rush_hour, dayofweek) > 0 AND regr_syy(is_rush_hour, dayofweek) > 0 THEN regr_sxy(is_rush_hour, dayofweek) / sqrt(regr_sxx(is_rush_hour, dayofweek) * regr_syy(is_rush_hour, dayofweek)) END AS r FROM p
  UNION ALL SELECT 16 AS ia, 11 AS ib, 'is_rush_hour' AS col_a, 'dist_travel_km' AS col_b, CASE WHEN count(is_rush_hour + dist_travel_km) >= 2 AND regr_sxx(is_rush_hour, dist_travel_km) > 0 AND regr_syy(is_rush_hour, dist_travel_km) > 0 THEN regr_sxy(is_rush_hour, dist_travel_km) / sqrt(regr_sxx(is_rush_hour, dist_travel_km) * regr_syy(is_rush_hour, dist_travel_km)) END AS r FROM p
  UNION ALL SELECT 16 AS ia, 12 AS ib, 'is_rush_hour' AS col_a, 'bearing' AS col_b, CASE WHEN count(is_rush_hour + bearing) >= 2 AND regr_sxx(is_rush_hour, bearing) > 0 AND regr_syy(is_rush_hour, bearing) > 0 THEN regr_sxy(is_rush_hour, bearing) / sqrt(regr_sxx(is_rush_hour, bearing) * regr_syy(is_rush_hour, bearing)) END AS r FROM p
  UNION ALL SELECT 16 AS ia, 13 AS ib, 'is_rush_hour' AS col_a, 'pickup_dist_from_center' AS col_b, CASE WHEN count(is_rush_hour + pickup_dist_from_center) >= 2 AND regr_sxx(is_rush_hour, pickup_dist_from_center) > 0 AND regr_syy(is_rush_hour, pickup_dist_from_center) > 0 THEN regr_sxy(is_rush_hour, pickup_dist_from_center) / sqrt(regr_sxx(is_rush_hour, pickup_dist_from_center) * regr_syy(is_rush_hour, pickup_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 16 AS ia, 14 AS ib, 'is_rush_hour' AS col_a, 'dropoff_dist_from_center' AS col_b, CASE WHEN count(is_rush_hour + dropoff_dist_from_center) >= 2 AND regr_sxx(is_rush_hour, dropoff_dist_from_center) > 0 AND regr_syy(is_rush_hour, dropoff_dist_from_center) > 0 THEN regr_sxy(is_rush_hour, dropoff_dist_from_center) / sqrt(regr_sxx(is_rush_hour, dropoff_dist_from_center) * regr_syy(is_rush_hour, dropoff_dist_from_center)) END AS r FROM p
  UNION ALL SELECT 16 AS ia, 15 AS ib, 'is_rush_hour' AS col_a, 'is_weekend' AS col_b, CASE WHEN count(is_rush_hour + is_weekend) >= 2 AND regr_sxx(is_rush_hour, is_weekend) > 0 AND regr_syy(is_rush_hour, is_weekend) > 0 THEN regr_sxy(is_rush_hour, is_weekend) / sqrt(regr_sxx(is_rush_hour, is_weekend) * regr_syy(is_rush_hour, is_weekend)) END AS r FROM p
  UNION ALL SELECT 16 AS ia, 16 AS ib, 'is_rush_hour' AS col_a, 'is_rush_hour' AS col_b, CASE WHEN regr_sxx(is_rush_hour, is_rush_hour) > 0 THEN 1.0 END AS r FROM p
) t ORDER BY ia, ib
