-- Hash sample of processed trips: MD5('sample:' || trip_id) prefix below 5% of 2^32.
SELECT trip_id, dist_travel_km, fare_amount FROM ({{processed_trips}}) p
WHERE ('0x' || substr(md5('sample:' || CAST(trip_id AS VARCHAR)), 1, 8))::UBIGINT < 0.05 * 4294967296
