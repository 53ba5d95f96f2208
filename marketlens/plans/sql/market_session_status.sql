WITH t AS (
  SELECT seq, symbol, ts FROM (
    SELECT seq, upper(trim(symbol)) AS symbol, ts,
           row_number() OVER (PARTITION BY seq ORDER BY recv_ts, price) AS rn
    FROM ticks
    WHERE price IS NOT NULL AND (isfinite(price) OR isinf(price)) AND price > 0 AND size IS NOT NULL
      AND size >= 0)
  WHERE rn = 1),
c AS (SELECT seq, symbol, ts, timezone('UTC', ts) AS u FROM t)
SELECT seq, symbol, ts,
  CASE WHEN isodow(u) <= 5
        AND ((hour(u) - 4 + 24) % 24) * 60 + minute(u) >= 570
        AND ((hour(u) - 4 + 24) % 24) * 60 + minute(u) < 960
       THEN 'MKT OPEN' ELSE 'MKT CLOSED' END AS status
FROM c
