-- Default cleaning recipe over distinct value rows; trip_id is the smallest row_no.
SELECT * FROM (
  SELECT min(row_no) AS trip_id, fare_amount, pickup_datetime, pickup_longitude, pickup_latitude,
         dropoff_longitude, dropoff_latitude, passenger_count
  FROM ({{raw_trips}}) r
  GROUP BY ALL
) d
WHERE fare_amount > 0
  AND passenger_count BETWEEN 1 AND 4
  AND pickup_longitude BETWEEN -180 AND 180
  AND dropoff_longitude BETWEEN -180 AND 180
  AND pickup_latitude BETWEEN -90 AND 90
  AND dropoff_latitude BETWEEN -90 AND 90
  AND coalesce(pickup_longitude <> 0, true) AND coalesce(pickup_latitude <> 0, true)
  AND coalesce(dropoff_longitude <> 0, true) AND coalesce(dropoff_latitude <> 0, true)
  AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL
