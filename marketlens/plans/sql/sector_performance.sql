-- uses: quote_snapshot
SELECT sector, count(*) AS n_symbols, count(*) FILTER (change_pct > 0) AS n_up,
       count(*) FILTER (change_pct < 0) AS n_down,
       sum(change_pct * market_cap) FILTER (market_cap > 0)
         / sum(market_cap) FILTER (market_cap > 0) AS change_pct,
       first(symbol ORDER BY change_pct DESC, symbol) AS top_symbol
FROM quote_snapshot WHERE change_pct IS NOT NULL GROUP BY sector
