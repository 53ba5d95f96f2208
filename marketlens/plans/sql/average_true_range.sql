WITH t AS (
  SELECT symbol, date, close,
    CASE WHEN lag(close) OVER w IS NULL THEN high - low
         ELSE greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w))
    END AS true_range
  FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY date)),
a AS (
  SELECT symbol, date, close, true_range,
    CASE WHEN count(true_range) OVER w = 14 THEN avg(true_range) OVER w END AS atr
  FROM t WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT symbol, date, true_range, atr, atr / nullif(close, 0) AS atr_pct FROM a
