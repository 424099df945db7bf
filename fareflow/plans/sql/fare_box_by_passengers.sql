-- Box-plot numbers of processed fares per passenger count.
WITH v AS (SELECT passenger_count AS g, fare_amount AS x FROM ({{processed_trips}}) p
           WHERE passenger_count IS NOT NULL AND fare_amount IS NOT NULL),
q AS (SELECT g, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY g),
w AS (SELECT q.g, least(min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)), q1) AS wl,
             greatest(max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)), q3) AS wh
      FROM v JOIN q USING (g) GROUP BY q.g, q1, q3)
SELECT q.g AS passenger_count, n, q1, median, q3, q3 - q1 AS iqr, wl AS whisker_low, wh AS whisker_high,
  (SELECT count(*) FROM v WHERE v.g = q.g AND (v.x < wl OR v.x > wh)) AS outliers
FROM q JOIN w USING (g) ORDER BY 1
