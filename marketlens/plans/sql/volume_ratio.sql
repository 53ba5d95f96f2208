WITH a AS (
  SELECT symbol, date, volume,
    CASE WHEN count(volume) OVER w = 20 THEN avg(volume) OVER w END AS avg_vol
  FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT symbol, date, volume / nullif(avg_vol, 0) AS volume_ratio FROM a
