-- Fifty half-kilometre bins of processed trip lengths from 0 to 25 km.
WITH b AS (SELECT least(CAST(floor(dist_travel_km / 0.5) AS BIGINT), 49) AS bin, count(*) AS c
           FROM ({{processed_trips}}) p WHERE dist_travel_km BETWEEN 0 AND 25 GROUP BY 1)
SELECT g.range AS bin, g.range * 0.5 AS bin_start, (g.range + 1) * 0.5 AS bin_end, coalesce(b.c, 0) AS trips
FROM range(50) g LEFT JOIN b ON b.bin = g.range ORDER BY 1
