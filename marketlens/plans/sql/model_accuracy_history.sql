-- Each version against the nearest lower one that has an accuracy.
WITH known AS (
  SELECT symbol, horizon, version, trained_at,
         CASE WHEN isfinite(accuracy) THEN accuracy END AS accuracy FROM model_runs),
runs AS (
  SELECT symbol, horizon, version, max(trained_at) AS trained_at,
         first(accuracy ORDER BY trained_at DESC, accuracy DESC NULLS LAST) AS accuracy
  FROM known GROUP BY symbol, horizon, version)
SELECT symbol, horizon, version, trained_at, accuracy,
       accuracy - last_value(accuracy IGNORE NULLS) OVER (
         PARTITION BY symbol, horizon ORDER BY version
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS change
FROM runs
