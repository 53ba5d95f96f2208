WITH members AS (
  SELECT upper(trim(symbol)) AS symbol, min(pos) AS pos FROM universes
  WHERE universe = 'commodities_fx' GROUP BY 1),
last_bar AS (
  SELECT symbol, arg_max(close, date) AS last FROM clean WHERE date <= DATE '2027-01-08'
  GROUP BY symbol),
fast AS (
  SELECT symbol, body FROM (
    SELECT symbol, body, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC) AS rn
    FROM profiles WHERE kind = 'fast' AND status = 200 AND json_valid(body)
      AND json_type(body) = 'OBJECT')
  WHERE rn = 1),
fp AS (
  SELECT symbol, coalesce(
    CASE WHEN json_type(body, '$.previousClose') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         THEN CAST(json_extract(body, '$.previousClose') AS DOUBLE) END,
    CASE WHEN json_type(body, '$.previous_close') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         THEN CAST(json_extract(body, '$.previous_close') AS DOUBLE) END) AS fprev
  FROM fast),
j AS (
  SELECT m.symbol, m.pos, l.last, coalesce(f.fprev, l.last) AS prev
  FROM members m JOIN last_bar l USING (symbol) LEFT JOIN fp f USING (symbol))
SELECT symbol, pos,
  CASE WHEN contains(symbol, '=X') THEN floor(last * 10000 + 0.5) / 10000
       ELSE floor(last * 100 + 0.5) / 100 END AS price,
  CASE WHEN contains(symbol, '=X') THEN floor((last - prev) * 10000 + 0.5) / 10000
       ELSE floor((last - prev) * 100 + 0.5) / 100 END AS change,
  floor(CASE WHEN prev = 0 THEN 0.0 ELSE (last - prev) / prev * 100 END * 100 + 0.5) / 100
    AS change_pct
FROM j
