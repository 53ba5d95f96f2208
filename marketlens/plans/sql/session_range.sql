-- uses: read_profiles, ingest_intraday_bars
WITH five AS (
  SELECT * FROM ingest_intraday_bars WHERE freq = '5m'),
last_day AS (
  SELECT symbol, max(local_date) AS d FROM five GROUP BY symbol),
sess AS (
  SELECT f.symbol, arg_min_null(f.open, f.ts) AS s_open, max(f.high) AS s_high, min(f.low) AS s_low
  FROM five f JOIN last_day l ON f.symbol = l.symbol AND f.local_date = l.d
  GROUP BY f.symbol),
daily AS (
  SELECT symbol, arg_max_null(open, date) AS d_open, arg_max_null(high, date) AS d_high,
         arg_max_null(low, date) AS d_low
  FROM clean WHERE date <= DATE '2027-01-08' GROUP BY symbol),
p AS (
  SELECT symbol,
    coalesce(max(num) FILTER (WHERE key = 'open'),
             max(num) FILTER (WHERE key = 'regularMarketOpen')) AS p_open,
    coalesce(max(num) FILTER (WHERE key = 'dayHigh'),
             max(num) FILTER (WHERE key = 'regularMarketDayHigh')) AS p_high,
    coalesce(max(num) FILTER (WHERE key = 'dayLow'),
             max(num) FILTER (WHERE key = 'regularMarketDayLow')) AS p_low
  FROM read_profiles WHERE kind = 'full' GROUP BY symbol),
syms AS (
  SELECT symbol FROM p UNION SELECT symbol FROM sess UNION SELECT symbol FROM daily)
SELECT s.symbol,
  floor(coalesce(p_open, s_open, d_open) * 100 + 0.5) / 100 AS open,
  floor(coalesce(p_high, s_high, d_high) * 100 + 0.5) / 100 AS day_high,
  floor(coalesce(p_low, s_low, d_low) * 100 + 0.5) / 100 AS day_low
FROM syms s LEFT JOIN p USING (symbol) LEFT JOIN sess USING (symbol)
  LEFT JOIN daily USING (symbol)
