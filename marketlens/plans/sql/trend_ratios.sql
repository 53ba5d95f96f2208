WITH s AS (
  SELECT symbol, date, close,
    CASE WHEN count(*) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma50,
    CASE WHEN count(*) OVER w200 = 200 THEN avg(close) OVER w200 END AS sma200
  FROM clean
  WINDOW w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w200 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW))
SELECT symbol, date, close / nullif(sma50, 0) - 1 AS price_vs_sma50,
       close / nullif(sma200, 0) - 1 AS price_vs_sma200,
       sma50 / nullif(sma200, 0) - 1 AS sma50_vs_sma200
FROM s
