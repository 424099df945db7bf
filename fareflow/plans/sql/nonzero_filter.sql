-- Raw trips with no coordinate equal to zero; missing values are not zero.
SELECT * FROM ({{raw_trips}}) r
WHERE coalesce(pickup_longitude <> 0, true) AND coalesce(pickup_latitude <> 0, true)
  AND coalesce(dropoff_longitude <> 0, true) AND coalesce(dropoff_latitude <> 0, true)
