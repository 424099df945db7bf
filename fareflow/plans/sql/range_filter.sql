-- Raw trips with 1 to 4 passengers.
SELECT * FROM ({{raw_trips}}) r WHERE passenger_count BETWEEN 1 AND 4
