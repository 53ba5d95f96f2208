WITH e AS (
  SELECT symbol, date,
    list_reduce(list(close) OVER w, lambda acc, x: acc * (1 - 2.0 / 13) + x * (2.0 / 13))
    - list_reduce(list(close) OVER w, lambda acc, x: acc * (1 - 2.0 / 27) + x * (2.0 / 27))
      AS macd
  FROM clean
  WINDOW w AS (PARTITION BY symbol ORDER BY date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
s AS (
  SELECT symbol, date, macd,
    list_reduce(list(macd) OVER (PARTITION BY symbol ORDER BY date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                lambda acc, x: acc * (1 - 2.0 / 10) + x * (2.0 / 10)) AS signal
  FROM e)
SELECT symbol, date, macd, signal, macd - signal AS histogram FROM s
