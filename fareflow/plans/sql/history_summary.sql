-- Count, mean fare and total distance of the twenty most recent quotes.
SELECT count(*) AS quotes, avg(predicted_fare) AS avg_fare, sum(dist_travel_km) AS total_distance_km
FROM (SELECT * FROM quote_log ORDER BY id DESC LIMIT 20) r HAVING count(*) > 0
