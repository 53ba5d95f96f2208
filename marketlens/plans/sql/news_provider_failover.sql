-- uses: select_headlines
WITH p AS (
  SELECT *, CASE provider WHEN 'newsapi' THEN 0 WHEN 'finnhub' THEN 1 ELSE 2 END AS prio
  FROM select_headlines)
SELECT query, rank, provider, title, publisher, link FROM p
WHERE prio = (SELECT min(prio) FROM p AS q WHERE q.query = p.query)
