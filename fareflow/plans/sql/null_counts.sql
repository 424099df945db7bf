-- Missing values per raw column, in schema order.
SELECT column_name, nulls FROM (
  SELECT 1 AS pos, 'row_no' AS column_name, count(*) FILTER (WHERE row_no IS NULL) AS nulls FROM ({{raw_trips}}) r
  UNION ALL SELECT 2, 'key', count(*) FILTER (WHERE "key" IS NULL) FROM ({{raw_trips}}) r
  UNION ALL SELECT 3, 'fare_amount', count(*) FILTER (WHERE fare_amount IS NULL) FROM ({{raw_trips}}) r
  UNION ALL SELECT 4, 'pickup_datetime', count(*) FILTER (WHERE pickup_datetime IS NULL) FROM ({{raw_trips}}) r
  UNION ALL SELECT 5, 'pickup_longitude', count(*) FILTER (WHERE pickup_longitude IS NULL) FROM ({{raw_trips}}) r
  UNION ALL SELECT 6, 'pickup_latitude', count(*) FILTER (WHERE pickup_latitude IS NULL) FROM ({{raw_trips}}) r
  UNION ALL SELECT 7, 'dropoff_longitude', count(*) FILTER (WHERE dropoff_longitude IS NULL) FROM ({{raw_trips}}) r
  UNION ALL SELECT 8, 'dropoff_latitude', count(*) FILTER (WHERE dropoff_latitude IS NULL) FROM ({{raw_trips}}) r
  UNION ALL SELECT 9, 'passenger_count', count(*) FILTER (WHERE passenger_count IS NULL) FROM ({{raw_trips}}) r
) t ORDER BY pos
