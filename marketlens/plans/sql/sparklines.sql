WITH clean1m AS (
  SELECT symbol, ts, close FROM (
    SELECT upper(trim(symbol)) AS symbol, freq, ts, close,
           row_number() OVER (PARTITION BY upper(trim(symbol)), freq, ts
                              ORDER BY volume DESC NULLS LAST, close DESC, open DESC NULLS LAST,
                                       high DESC NULLS LAST, low DESC NULLS LAST, tz DESC) AS rn
    FROM intraday_bars WHERE close IS NOT NULL AND (isfinite(close) OR isinf(close)))
  WHERE rn = 1 AND freq = '1m'),
last50 AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS k FROM clean1m)
SELECT symbol, list(floor(close * 100 + 0.5) / 100 ORDER BY ts) AS closes,
       CAST(count(*) AS INTEGER) AS n_points
FROM last50 WHERE k <= 50 GROUP BY symbol
