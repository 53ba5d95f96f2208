-- uses: coalesce_price_fields
WITH b AS (
  SELECT symbol, max(close) FILTER (WHERE rn = 1) AS last_close,
         max(close) FILTER (WHERE rn = 2) AS bar_prev
  FROM (SELECT symbol, close, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn
        FROM clean WHERE date <= DATE '2027-01-08')
  WHERE rn <= 5 GROUP BY symbol),
j AS (
  SELECT coalesce(p.symbol, b.symbol) AS symbol, p.price, p.prev_close, b.last_close, b.bar_prev
  FROM coalesce_price_fields p FULL OUTER JOIN b USING (symbol)),
r AS (
  SELECT symbol,
    (price IS NULL OR prev_close IS NULL) AND last_close IS NOT NULL AS use_bars,
    price, prev_close, last_close, bar_prev FROM j),
v AS (
  SELECT symbol,
    CASE WHEN use_bars THEN last_close ELSE price END AS price,
    CASE WHEN use_bars THEN coalesce(bar_prev, last_close) ELSE prev_close END AS prev_close,
    CASE WHEN use_bars THEN 'bars' ELSE 'profile' END AS source
  FROM r),
c AS (
  SELECT *, CASE WHEN price IS NOT NULL AND price <> 0 AND prev_close IS NOT NULL
                      AND prev_close <> 0 THEN price - prev_close ELSE 0.0 END AS change
  FROM v)
SELECT symbol, price, prev_close, change,
  CASE WHEN prev_close IS NOT NULL AND prev_close <> 0 AND change <> 0
       THEN change / prev_close * 100 ELSE 0.0 END AS change_pct,
  source
FROM c
