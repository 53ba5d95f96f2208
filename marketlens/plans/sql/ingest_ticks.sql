SELECT seq, symbol, ts, price, size, recv_ts FROM (
  SELECT seq, upper(trim(symbol)) AS symbol, ts, price, size, recv_ts,
         row_number() OVER (PARTITION BY seq ORDER BY recv_ts, price, size, ts, symbol) AS rn
  FROM ticks
  WHERE price IS NOT NULL AND (isfinite(price) OR isinf(price)) AND price > 0 AND size IS NOT NULL AND size >= 0)
WHERE rn = 1
