-- Trips and mean fare per pickup hour of processed trips.
SELECT hour, count(*) AS trips, avg(fare_amount) AS avg_fare
FROM ({{processed_trips}}) p WHERE hour IS NOT NULL GROUP BY hour ORDER BY hour
