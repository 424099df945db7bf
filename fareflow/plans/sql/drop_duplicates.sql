-- One row per distinct value combination, with the smallest row number as trip_id.
SELECT min(row_no) AS trip_id, fare_amount, pickup_datetime, pickup_longitude, pickup_latitude,
  dropoff_longitude, dropoff_latitude, passenger_count
FROM ({{raw_trips}}) r GROUP BY ALL
