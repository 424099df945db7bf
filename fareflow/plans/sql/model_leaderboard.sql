-- Status, rounded test metrics and the best ready model of each catalogued model.
WITH latest AS (
  SELECT model_name, status, test_mae, test_rmse, test_r2,
    row_number() OVER (PARTITION BY model_name ORDER BY trained_at DESC, run_id DESC) AS rn
  FROM model_runs),
s AS (
  SELECT c.position, c.model_name,
    CASE WHEN l.status = 'ok' THEN 'Ready' WHEN l.status = 'load_failed' THEN 'Load failed' ELSE 'Not trained' END AS status,
    CASE WHEN l.status = 'ok' THEN CAST(printf('%.3f', l.test_mae) AS DOUBLE) END AS mae,
    CASE WHEN l.status = 'ok' THEN CAST(printf('%.3f', l.test_rmse) AS DOUBLE) END AS rmse,
    CASE WHEN l.status = 'ok' THEN CAST(printf('%.3f', l.test_r2) AS DOUBLE) END AS r2
  FROM model_catalog c LEFT JOIN latest l ON l.model_name = c.model_name AND l.rn = 1)
SELECT position, model_name, status, mae, rmse, r2,
  coalesce(status = 'Ready' AND position = (SELECT position FROM s WHERE status = 'Ready' ORDER BY rmse NULLS LAST, position LIMIT 1), false) AS best
FROM s ORDER BY position
