WITH b AS (
  SELECT date, close FROM clean WHERE symbol = 'SPY'
    AND date <= DATE '2027-01-08' AND date > DATE '2027-01-08' - INTERVAL 5 YEAR)
SELECT date,
  close / nullif(lag(close, 5) OVER w, 0) - 1 AS spy_return_5d,
  close / nullif(lag(close, 20) OVER w, 0) - 1 AS spy_return_20d,
  CASE WHEN count(*) OVER w50 = 50 THEN close / nullif(avg(close) OVER w50, 0) - 1 END
    AS spy_trend
FROM b
WINDOW w AS (ORDER BY date), w50 AS (ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
