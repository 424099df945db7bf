-- Raw time text of cleaned trips and its strict wall-clock parse.
SELECT trip_id, pickup_datetime AS pickup_datetime_text, ts AS pickup_datetime FROM ({{parsed_time}}) p
