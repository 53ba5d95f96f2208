SELECT symbol, date,
       close / nullif(lag(close, 5) OVER w, 0) - 1 AS mom5,
       close / nullif(lag(close, 20) OVER w, 0) - 1 AS mom20
FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY date)
