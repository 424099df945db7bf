-- Missing dropoff coordinates and passenger counts filled with the column mean.
SELECT row_no, "key", fare_amount, pickup_datetime, pickup_longitude, pickup_latitude,
  coalesce(dropoff_longitude, (SELECT avg(dropoff_longitude) FROM ({{raw_trips}}) a)) AS dropoff_longitude,
  coalesce(dropoff_latitude, (SELECT avg(dropoff_latitude) FROM ({{raw_trips}}) b)) AS dropoff_latitude,
  coalesce(CAST(passenger_count AS DOUBLE), (SELECT avg(passenger_count) FROM ({{raw_trips}}) c)) AS passenger_count
FROM ({{raw_trips}}) r
