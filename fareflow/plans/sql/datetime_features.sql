-- Calendar parts of the parsed pickup time of cleaned trips.
SELECT trip_id, pickup_datetime, hour, day, month, year, dayofweek FROM ({{engineered_trips}}) e
