-- uses: read_profiles, ingest_intraday_bars
WITH members AS (
  SELECT upper(trim(symbol)) AS symbol, min(pos) AS pos, min(display_name) AS display_name
  FROM universes WHERE universe = 'indices' GROUP BY 1),
m1 AS (SELECT * FROM ingest_intraday_bars WHERE freq = '1m'),
fl AS (
  SELECT symbol, arg_max(close, ts) AS last, arg_min(close, ts) AS first FROM m1 GROUP BY 1),
sp AS (
  SELECT symbol, list(floor(close * 100 + 0.5) / 100 ORDER BY ts) AS sparkline FROM (
    SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS k
    FROM m1) WHERE k <= 50 GROUP BY 1),
fast AS (
  SELECT symbol, coalesce(max(num) FILTER (WHERE key = 'previousClose'),
                          max(num) FILTER (WHERE key = 'previous_close')) AS fprev
  FROM read_profiles WHERE kind = 'fast' GROUP BY symbol),
j AS (
  SELECT m.symbol, m.pos, coalesce(m.display_name, m.symbol) AS display_name, fl.last,
         coalesce(f.fprev, fl.first) AS prev, sp.sparkline
  FROM members m LEFT JOIN fl USING (symbol) LEFT JOIN sp USING (symbol)
  LEFT JOIN fast f USING (symbol))
SELECT symbol, pos, display_name,
  floor(last * 100 + 0.5) / 100 AS price,
  floor((last - prev) * 100 + 0.5) / 100 AS change,
  floor(CASE WHEN prev = 0 THEN 0.0 ELSE (last - prev) / prev * 100 END * 100 + 0.5) / 100
    AS change_pct,
  CASE WHEN last IS NOT NULL THEN sparkline END AS sparkline,
  CASE WHEN last IS NULL THEN 'No data' END AS error
FROM j
