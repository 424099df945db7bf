-- Trips and mean fare per calendar hour of processed trips with a known time.
SELECT date_trunc('hour', pickup_datetime) AS window_start,
  date_trunc('hour', pickup_datetime) + INTERVAL 1 HOUR AS window_end,
  count(*) AS trips, avg(fare_amount) AS avg_fare
FROM ({{processed_trips}}) p WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2 ORDER BY 1
