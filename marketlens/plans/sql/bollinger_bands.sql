WITH b AS (
  SELECT symbol, date, close,
    CASE WHEN count(*) OVER w = 20 THEN avg(close) OVER w END AS m,
    CASE WHEN count(*) OVER w = 20 THEN stddev_samp(close) OVER w END AS s
  FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT symbol, date, m + 2 * s AS upper, m - 2 * s AS lower,
       (close - (m - 2 * s)) / ((m + 2 * s) - (m - 2 * s) + 1e-9) AS position
FROM b
