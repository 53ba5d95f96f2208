SELECT symbol, date,
  CASE WHEN count(*) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma20,
  CASE WHEN count(*) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma50,
  CASE WHEN count(*) OVER w200 = 200 THEN avg(close) OVER w200 END AS sma200
FROM clean
WINDOW w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
       w200 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
