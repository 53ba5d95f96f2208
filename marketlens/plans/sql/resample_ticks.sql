WITH t AS (
  SELECT seq, symbol, ts, price, size FROM (
    SELECT seq, upper(trim(symbol)) AS symbol, ts, price, size,
           row_number() OVER (PARTITION BY seq ORDER BY recv_ts, price) AS rn
    FROM ticks
    WHERE price IS NOT NULL AND (isfinite(price) OR isinf(price)) AND price > 0 AND size IS NOT NULL
      AND size >= 0)
  WHERE rn = 1)
SELECT symbol, '1m' AS freq, time_bucket(INTERVAL 1 MINUTE, ts) AS bar_start,
       arg_min(price, (ts, seq)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, seq)) AS close, CAST(sum(size) AS BIGINT) AS volume,
       count(*) AS trades
FROM t GROUP BY 1, 2, 3
