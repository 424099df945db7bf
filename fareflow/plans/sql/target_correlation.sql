-- Pearson r of each numeric cleaned column with the fare, strongest first.
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, pos) AS BIGINT) AS rank, column_name, r
FROM (
  SELECT 1 AS pos, 'fare_amount' AS column_name, CASE WHEN var_pop(fare_amount) > 0 THEN 1.0 END AS r FROM ({{clean_trips}}) c
  UNION ALL SELECT 2, 'pickup_longitude', CASE WHEN regr_sxx(fare_amount, pickup_longitude) > 0 AND regr_syy(fare_amount, pickup_longitude) > 0 THEN corr(fare_amount, pickup_longitude) END FROM ({{clean_trips}}) c
  UNION ALL SELECT 3, 'pickup_latitude', CASE WHEN regr_sxx(fare_amount, pickup_latitude) > 0 AND regr_syy(fare_amount, pickup_latitude) > 0 THEN corr(fare_amount, pickup_latitude) END FROM ({{clean_trips}}) c
  UNION ALL SELECT 4, 'dropoff_longitude', CASE WHEN regr_sxx(fare_amount, dropoff_longitude) > 0 AND regr_syy(fare_amount, dropoff_longitude) > 0 THEN corr(fare_amount, dropoff_longitude) END FROM ({{clean_trips}}) c
  UNION ALL SELECT 5, 'dropoff_latitude', CASE WHEN regr_sxx(fare_amount, dropoff_latitude) > 0 AND regr_syy(fare_amount, dropoff_latitude) > 0 THEN corr(fare_amount, dropoff_latitude) END FROM ({{clean_trips}}) c
  UNION ALL SELECT 6, 'passenger_count', CASE WHEN regr_sxx(fare_amount, passenger_count) > 0 AND regr_syy(fare_amount, passenger_count) > 0 THEN corr(fare_amount, passenger_count) END FROM ({{clean_trips}}) c
) t ORDER BY rank
