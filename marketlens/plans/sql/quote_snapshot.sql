-- uses: read_profiles, resolve_price, session_range, volume_stats, enterprise_value, trailing_averages
WITH full_bag AS (
  SELECT symbol,
    coalesce(max(text) FILTER (WHERE key = 'longName'),
             max(text) FILTER (WHERE key = 'shortName')) AS name,
    max(text) FILTER (WHERE key = 'quoteType') AS quote_type,
    max(text) FILTER (WHERE key = 'currency') AS currency,
    max(text) FILTER (WHERE key = 'exchange') AS exchange,
    nullif(max(text) FILTER (WHERE key = 'sector'), '') AS sector,
    nullif(max(text) FILTER (WHERE key = 'industry'), '') AS industry,
    coalesce(max(num) FILTER (WHERE key = 'bid'), max(num) FILTER (WHERE key = 'bidPrice'))
      AS bid,
    coalesce(max(num) FILTER (WHERE key = 'ask'), max(num) FILTER (WHERE key = 'askPrice'))
      AS ask,
    CAST(trunc(max(num) FILTER (WHERE key = 'marketCap')) AS BIGINT) AS market_cap,
    floor(max(num) FILTER (WHERE key = 'trailingPE') * 100 + 0.5) / 100 AS pe_ratio,
    floor(max(num) FILTER (WHERE key = 'fiftyTwoWeekHigh') * 100 + 0.5) / 100 AS high_52w,
    floor(max(num) FILTER (WHERE key = 'fiftyTwoWeekLow') * 100 + 0.5) / 100 AS low_52w
  FROM read_profiles WHERE kind = 'full' GROUP BY symbol),
syms AS (
  SELECT DISTINCT symbol FROM clean
  UNION SELECT DISTINCT symbol FROM read_profiles)
SELECT s.symbol, coalesce(b.name, s.symbol) AS name,
  coalesce(b.quote_type, 'EQUITY') AS quote_type, coalesce(b.currency, 'USD') AS currency,
  coalesce(b.exchange, '') AS exchange, coalesce(b.sector, '—') AS sector,
  coalesce(b.industry, '—') AS industry,
  nullif(floor(r.price * 100 + 0.5) / 100, 0) AS price,
  floor(r.change * 100 + 0.5) / 100 AS change,
  floor(r.change_pct * 100 + 0.5) / 100 AS change_pct,
  g.open, g.day_high, g.day_low, b.bid, b.ask, v.volume, v.avg_volume, b.market_cap,
  e.enterprise_value, b.pe_ratio, b.high_52w, b.low_52w, t.fifty_day_avg,
  t.two_hundred_day_avg
FROM syms s LEFT JOIN full_bag b USING (symbol) LEFT JOIN resolve_price r USING (symbol)
  LEFT JOIN session_range g USING (symbol) LEFT JOIN volume_stats v USING (symbol)
  LEFT JOIN enterprise_value e USING (symbol) LEFT JOIN trailing_averages t USING (symbol)
