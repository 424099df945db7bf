-- Processed trips: engineered trips of plausible length.
SELECT * FROM ({{engineered_trips}}) e WHERE dist_travel_km BETWEEN 0.01 AND 150
