-- uses: read_profiles
WITH y AS (
  SELECT symbol, close, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn
  FROM clean WHERE date <= DATE '2027-01-08' AND date > DATE '2027-01-08' - INTERVAL 1 YEAR),
c AS (
  SELECT symbol, count(*) AS n,
    avg(CAST(close AS DECIMAL(38, 12))) FILTER (WHERE rn <= 50) AS m50,
    avg(CAST(close AS DECIMAL(38, 12))) AS m200
  FROM y WHERE rn <= 200 GROUP BY symbol),
p AS (
  SELECT symbol,
    floor(max(num) FILTER (WHERE key = 'fiftyDayAverage') * 100 + 0.5) / 100 AS p50,
    floor(max(num) FILTER (WHERE key = 'twoHundredDayAverage') * 100 + 0.5) / 100 AS p200
  FROM read_profiles WHERE kind = 'full' GROUP BY symbol),
j AS (
  SELECT coalesce(p.symbol, c.symbol) AS symbol, p.p50, p.p200, c.n, c.m50, c.m200,
         (p.p50 IS NULL OR p.p200 IS NULL) AND coalesce(c.n, 0) >= 50 AS fill
  FROM p FULL OUTER JOIN c USING (symbol))
SELECT symbol,
  CASE WHEN p50 IS NULL AND fill THEN floor(CAST(m50 AS DOUBLE) * 100 + 0.5) / 100 ELSE p50 END
    AS fifty_day_avg,
  CASE WHEN p200 IS NULL AND fill AND n >= 200
       THEN floor(CAST(m200 AS DOUBLE) * 100 + 0.5) / 100 ELSE p200 END AS two_hundred_day_avg
FROM j
