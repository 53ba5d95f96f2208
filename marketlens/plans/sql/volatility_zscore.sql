WITH v AS (
  SELECT date, close AS vix FROM clean WHERE symbol = '^VIX'
    AND date <= DATE '2027-01-08' AND date > DATE '2027-01-08' - INTERVAL 5 YEAR)
SELECT date, vix,
  CASE WHEN count(*) OVER w = 30
       THEN (vix - avg(vix) OVER w) / (stddev_samp(vix) OVER w + 1e-9) END AS vix_zscore
FROM v WINDOW w AS (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
