SELECT symbol, date, CAST(12 AS INTEGER) AS span,
  list_reduce(list(close) OVER (PARTITION BY symbol ORDER BY date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
              lambda acc, x: acc * (1 - 2.0 / 13) + x * (2.0 / 13)) AS ema
FROM clean
