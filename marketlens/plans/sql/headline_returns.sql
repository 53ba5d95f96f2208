-- uses: score_sentiment, read_newsapi_payloads, read_finnhub_payloads, read_yahoo_news_payloads
WITH items AS (
  SELECT 'newsapi' AS provider, * FROM read_newsapi_payloads
  UNION ALL SELECT 'finnhub', * FROM read_finnhub_payloads
  UNION ALL SELECT 'yahoo', * FROM read_yahoo_news_payloads),
articles AS (
  SELECT upper(trim(i.query)) AS symbol, i.title, i.published_at, any_value(s.score) AS score
  FROM items i JOIN score_sentiment s USING (provider, query, fetched_at, pos)
  WHERE i.published_at IS NOT NULL AND i.title NOT IN ('', '[Removed]') GROUP BY 1, 2, 3),
zones AS (SELECT symbol, arg_max(tz, date) AS zone FROM clean GROUP BY symbol),
daily AS (
  SELECT symbol, CAST(timezone(zone, CAST(published_at AS TIMESTAMPTZ)) AS DATE) AS date,
         count(*) AS n_headlines, avg(score) AS mean_score
  FROM articles JOIN zones USING (symbol) GROUP BY 1, 2)
SELECT d.symbol, d.date, d.n_headlines, d.mean_score,
  (SELECT arg_min(c.close, c.date) FROM clean c WHERE c.symbol = d.symbol AND c.date > d.date)
  / nullif((SELECT arg_max(c.close, c.date) FROM clean c
            WHERE c.symbol = d.symbol AND c.date <= d.date), 0) - 1 AS next_return
FROM daily d
