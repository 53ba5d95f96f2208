-- uses: rsi
WITH b AS (
  SELECT symbol, date, rsi,
    CASE WHEN count(rsi) OVER w = 14 THEN min(rsi) OVER w END AS lo,
    CASE WHEN count(rsi) OVER w = 14 THEN max(rsi) OVER w END AS hi
  FROM rsi WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT symbol, date, CASE WHEN lo IS NOT NULL THEN (rsi - lo) / (hi - lo + 1e-9) END AS stoch_rsi
FROM b
