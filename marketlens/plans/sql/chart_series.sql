-- uses: ingest_intraday_bars
WITH five AS (SELECT * FROM ingest_intraday_bars WHERE freq = '5m'),
last_day AS (SELECT symbol, max(local_date) AS d FROM five GROUP BY symbol),
sess AS (
  SELECT f.symbol, 'session' AS grain,
         list(strftime(timezone(f.tz, f.ts), '%H:%M') ORDER BY f.ts) AS labels,
         list(floor(f.close * 100 + 0.5) / 100 ORDER BY f.ts) AS prices
  FROM five f JOIN last_day l ON f.symbol = l.symbol AND f.local_date = l.d
  GROUP BY f.symbol),
yr AS (
  SELECT symbol, 'year' AS grain, list(strftime(date, '%Y-%m-%d') ORDER BY date) AS labels,
         list(floor(close * 100 + 0.5) / 100 ORDER BY date) AS prices
  FROM clean WHERE date <= DATE '2027-01-08' AND date > DATE '2027-01-08' - INTERVAL 1 YEAR
  GROUP BY symbol)
SELECT * FROM sess UNION ALL SELECT * FROM yr
