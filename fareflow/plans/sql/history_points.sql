-- Pickup and dropoff of each of the twenty most recent quotes.
SELECT id, 'pickup' AS point, pickup_lat AS lat, pickup_lon AS lon FROM (SELECT * FROM quote_log ORDER BY id DESC LIMIT 20) a
UNION ALL
SELECT id, 'dropoff', dropoff_lat, dropoff_lon FROM (SELECT * FROM quote_log ORDER BY id DESC LIMIT 20) b
