-- The five raw rows with the smallest row numbers, first five columns.
SELECT row_no, "key", fare_amount, pickup_datetime, pickup_longitude
FROM ({{raw_trips}}) r ORDER BY row_no LIMIT 5
