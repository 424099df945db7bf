-- Raw rows with any coordinate exactly zero, with their total.
SELECT row_no, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
  count(*) OVER () AS zero_rows
FROM ({{raw_trips}}) r
WHERE pickup_longitude = 0 OR pickup_latitude = 0 OR dropoff_longitude = 0 OR dropoff_latitude = 0
