-- uses: read_newsapi_payloads, read_finnhub_payloads, read_yahoo_news_payloads
WITH items AS (
  SELECT 'newsapi' AS provider, query, fetched_at, pos, title FROM read_newsapi_payloads
  UNION ALL SELECT 'finnhub', query, fetched_at, pos, title FROM read_finnhub_payloads
  UNION ALL SELECT 'yahoo', query, fetched_at, pos, title FROM read_yahoo_news_payloads),
toks AS (
  SELECT provider, query, fetched_at, pos, t.tok, t.i
  FROM items, unnest(regexp_extract_all(lower(title), '[\pL'']+')) WITH ORDINALITY AS t(tok, i)),
known AS (
  SELECT k.*, l.polarity, l.intensity, l.is_negation
  FROM toks k JOIN lexicon l ON l.word = k.tok),
ctx AS (
  SELECT *,
    lag(i, 1) OVER w AS i1, lag(intensity, 1) OVER w AS m1, lag(is_negation, 1) OVER w AS n1,
    lag(i, 2) OVER w AS i2, lag(is_negation, 2) OVER w AS n2
  FROM known
  WINDOW w AS (PARTITION BY provider, query, fetched_at, pos ORDER BY i)),
contrib AS (
  SELECT provider, query, fetched_at, pos,
    CASE WHEN i1 = i - 1 THEN m1 END AS m,
    CASE WHEN i1 = i - 1 THEN n1 END AS neg1,
    CASE WHEN i2 = i - 2 THEN n2 END AS neg2,
    polarity
  FROM ctx WHERE polarity IS NOT NULL),
scored AS (
  SELECT provider, query, fetched_at, pos,
    avg(least(greatest(polarity * coalesce(m, 1.0)
      * CASE WHEN (CASE WHEN m IS NOT NULL THEN neg2 ELSE neg1 END) THEN -0.5 ELSE 1.0 END,
      -1.0), 1.0)) AS score
  FROM contrib GROUP BY 1, 2, 3, 4)
SELECT i.provider, i.query, i.fetched_at, i.pos, coalesce(s.score, 0.0) AS score
FROM items i LEFT JOIN scored s USING (provider, query, fetched_at, pos)
