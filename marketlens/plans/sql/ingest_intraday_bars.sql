SELECT symbol, freq, ts, CAST(timezone(tz, ts) AS DATE) AS local_date, tz, open, high, low,
       close, volume FROM (
  SELECT upper(trim(symbol)) AS symbol, freq, ts, tz, open, high, low, close, volume,
         row_number() OVER (PARTITION BY upper(trim(symbol)), freq, ts
                            ORDER BY volume DESC NULLS LAST, close DESC, open DESC NULLS LAST,
                                     high DESC NULLS LAST, low DESC NULLS LAST, tz DESC) AS rn
  FROM intraday_bars WHERE close IS NOT NULL AND (isfinite(close) OR isinf(close)))
WHERE rn = 1
