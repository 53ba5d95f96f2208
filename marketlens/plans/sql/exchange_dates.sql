SELECT symbol, ts, tz, CAST(timezone(tz, ts) AS DATE) AS local_date,
       CAST(timezone('UTC', ts) AS DATE) AS utc_date,
       CAST(timezone(tz, ts) AS DATE) <> CAST(timezone('UTC', ts) AS DATE) AS shifted
FROM (SELECT DISTINCT symbol, ts, tz FROM bars)
