WITH year AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS k FROM clean
  WHERE date <= DATE '2027-01-08' AND date > DATE '2027-01-08' - INTERVAL 1 YEAR),
packed AS (
  SELECT symbol, list(strftime(date, '%Y-%m-%d') ORDER BY date) AS dates,
         list(floor(open * 100 + 0.5) / 100 ORDER BY date) AS open,
         list(floor(high * 100 + 0.5) / 100 ORDER BY date) AS high,
         list(floor(low * 100 + 0.5) / 100 ORDER BY date) AS low,
         list(floor(close * 100 + 0.5) / 100 ORDER BY date) AS close,
         list(volume ORDER BY date) AS volume
  FROM year WHERE k <= 30 GROUP BY symbol),
prof AS (
  SELECT DISTINCT symbol FROM profiles
  WHERE status = 200 AND json_valid(replace(body, 'NaN', 'null'))
    AND json_type(replace(body, 'NaN', 'null')) = 'OBJECT'
    AND len(json_keys(replace(body, 'NaN', 'null'))) > 0),
syms AS (SELECT DISTINCT symbol FROM clean UNION SELECT symbol FROM prof)
SELECT s.symbol, coalesce(p.dates, []) AS dates, coalesce(p.open, []) AS open,
       coalesce(p.high, []) AS high, coalesce(p.low, []) AS low, coalesce(p.close, []) AS close,
       coalesce(p.volume, []) AS volume
FROM syms s LEFT JOIN packed p USING (symbol)
