WITH m AS (
  SELECT symbol, date, coalesce(close - lag(close) OVER (PARTITION BY symbol ORDER BY date), 0)
         AS move
  FROM clean),
g AS (
  SELECT symbol, date,
    CASE WHEN count(*) OVER w = 14 THEN avg(greatest(move, 0)) OVER w END AS gain,
    CASE WHEN count(*) OVER w = 14 THEN avg(greatest(-move, 0)) OVER w END AS loss
  FROM m WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT symbol, date, 100 - 100 / (1 + gain / (loss + 1e-9)) AS rsi FROM g
