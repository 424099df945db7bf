-- Exact describe statistics of the fare, passengers and coordinates.
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (
  SELECT 1 AS pos, 'fare_amount' AS column_name, fare_amount AS v FROM ({{raw_trips}}) r
  UNION ALL SELECT 2, 'passenger_count', CAST(passenger_count AS DOUBLE) FROM ({{raw_trips}}) r
  UNION ALL SELECT 3, 'pickup_longitude', pickup_longitude FROM ({{raw_trips}}) r
  UNION ALL SELECT 4, 'pickup_latitude', pickup_latitude FROM ({{raw_trips}}) r
  UNION ALL SELECT 5, 'dropoff_longitude', dropoff_longitude FROM ({{raw_trips}}) r
  UNION ALL SELECT 6, 'dropoff_latitude', dropoff_latitude FROM ({{raw_trips}}) r
) t GROUP BY pos, column_name ORDER BY pos
