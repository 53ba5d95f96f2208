-- uses: read_profiles
WITH b AS (
  SELECT symbol, max(volume) FILTER (WHERE rn = 1) AS last_volume,
         avg(CAST(volume AS DECIMAL(38, 12))) AS mean_volume, count(*) AS n
  FROM (SELECT symbol, volume, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn
        FROM clean WHERE date <= DATE '2027-01-08')
  WHERE rn <= 5 GROUP BY symbol),
p AS (
  SELECT symbol, max(num) FILTER (WHERE key = 'volume') AS p_vol,
    coalesce(max(num) FILTER (WHERE key = 'averageVolume'),
             max(num) FILTER (WHERE key = 'regularMarketVolume')) AS p_avg
  FROM read_profiles WHERE kind = 'full' GROUP BY symbol),
j AS (
  SELECT coalesce(p.symbol, b.symbol) AS symbol, p.p_vol, p.p_avg, b.last_volume,
         b.mean_volume, b.n
  FROM p FULL OUTER JOIN b USING (symbol))
SELECT symbol,
  CASE WHEN p_vol IS NOT NULL AND p_vol <> 0 THEN CAST(trunc(p_vol) AS BIGINT)
       ELSE last_volume END AS volume,
  coalesce(CAST(trunc(CASE WHEN p_avg IS NOT NULL AND p_avg <> 0 THEN p_avg ELSE p_vol END)
                AS BIGINT),
           CASE WHEN n > 0 THEN CAST(trunc(mean_volume) AS BIGINT) END) AS avg_volume
FROM j
