-- uses: most_active_from_bars, rsi, trend_ratios
WITH last_row AS (
  SELECT r.symbol, arg_max_null(r.rsi, r.date) AS rsi,
         arg_max_null(t.price_vs_sma50, r.date) AS price_vs_sma50
  FROM rsi r JOIN trend_ratios t USING (symbol, date)
  WHERE r.date <= DATE '2027-01-08' GROUP BY r.symbol)
SELECT b.rank, b.ticker, b.price, b.change_pct, l.rsi, l.price_vs_sma50
FROM most_active_from_bars b LEFT JOIN last_row l ON l.symbol = b.ticker
