WITH ltb AS (
  SELECT symbol, max(close) FILTER (WHERE rn = 1) AS last_close,
         max(close) FILTER (WHERE rn = 2) AS prev_close,
         max(volume) FILTER (WHERE rn = 1) AS last_volume, count(*) AS n_bars
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn
        FROM clean WHERE date <= DATE '2027-01-08')
  GROUP BY symbol),
members AS (
  SELECT upper(trim(symbol)) AS symbol, min(pos) AS pos FROM universes
  WHERE universe = 'active' GROUP BY 1),
cands AS (
  SELECT m.symbol AS ticker, m.pos, l.last_close, l.prev_close, l.last_volume AS volume
  FROM members m JOIN ltb l USING (symbol)
  WHERE l.n_bars >= 2 AND l.last_close <> 0 AND l.prev_close <> 0 AND l.last_volume <> 0),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY volume DESC, pos ASC) AS rank FROM cands)
SELECT CAST(rank AS INTEGER) AS rank, ticker,
       floor(last_close * 100 + 0.5) / 100 AS price,
       floor((last_close - prev_close) * 100 + 0.5) / 100 AS change,
       floor((last_close - prev_close) / prev_close * 100 * 100 + 0.5) / 100 AS change_pct,
       volume
FROM ranked WHERE rank <= 50
