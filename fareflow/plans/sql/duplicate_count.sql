-- Rows beyond the first of each group of identical raw rows, and all rows.
SELECT CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS duplicates, CAST(coalesce(sum(c), 0) AS BIGINT) AS "rows"
FROM (
  SELECT row_no, "key", fare_amount, pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude,
    dropoff_latitude, passenger_count, count(*) AS c
  FROM ({{raw_trips}}) r GROUP BY ALL
) g
