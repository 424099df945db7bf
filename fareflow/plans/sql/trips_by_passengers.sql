-- Trips per passenger count of processed trips.
SELECT passenger_count, count(*) AS trips FROM ({{processed_trips}}) p
WHERE passenger_count IS NOT NULL GROUP BY passenger_count ORDER BY passenger_count
