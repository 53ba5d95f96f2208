WITH ltb AS (
  SELECT symbol, max(close) FILTER (WHERE rn = 1) AS last_close,
         max(close) FILTER (WHERE rn = 2) AS prev_close, count(*) AS n_bars
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn
        FROM clean WHERE date <= DATE '2027-01-08')
  GROUP BY symbol)
SELECT symbol, last_close, prev_close, last_close - prev_close AS change,
       CASE WHEN prev_close = 0 THEN 0.0 ELSE (last_close - prev_close) / prev_close * 100 END
         AS change_pct
FROM ltb WHERE n_bars >= 2
