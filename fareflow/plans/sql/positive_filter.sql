-- Raw trips with a strictly positive fare.
SELECT * FROM ({{raw_trips}}) r WHERE fare_amount > 0
