-- Raw trips without the row number and recorder key.
SELECT fare_amount, pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude,
  dropoff_latitude, passenger_count FROM ({{raw_trips}}) r
