-- One clean bar per (symbol, exchange-local date): latest fetch, then close, then volume.
SELECT symbol, date, tz, open, high, low, close, volume, fetched_at FROM (
  SELECT upper(trim(symbol)) AS symbol, CAST(timezone(tz, ts) AS DATE) AS date, tz, open, high,
         low, close, volume, fetched_at,
         row_number() OVER (PARTITION BY upper(trim(symbol)), CAST(timezone(tz, ts) AS DATE)
                            ORDER BY fetched_at DESC, close DESC, volume DESC NULLS LAST,
                                     open DESC NULLS LAST, high DESC NULLS LAST,
                                     low DESC NULLS LAST, tz DESC) AS rn
  FROM bars WHERE close IS NOT NULL AND (isfinite(close) OR isinf(close))
) WHERE rn = 1
