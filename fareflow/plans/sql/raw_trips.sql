-- Raw trips as ingested: fixed columns, NaN read as null. The text test also catches NaN bit
-- patterns that this engine's isnan() does not report.
SELECT
  row_no,
  "key",
  CASE WHEN isnan(fare_amount) OR lower(CAST(fare_amount AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE fare_amount END AS fare_amount,
  pickup_datetime,
  CASE WHEN isnan(pickup_longitude) OR lower(CAST(pickup_longitude AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE pickup_longitude END AS pickup_longitude,
  CASE WHEN isnan(pickup_latitude) OR lower(CAST(pickup_latitude AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE pickup_latitude END AS pickup_latitude,
  CASE WHEN isnan(dropoff_longitude) OR lower(CAST(dropoff_longitude AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE dropoff_longitude END AS dropoff_longitude,
  CASE WHEN isnan(dropoff_latitude) OR lower(CAST(dropoff_latitude AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE dropoff_latitude END AS dropoff_latitude,
  passenger_count
FROM trip_records
