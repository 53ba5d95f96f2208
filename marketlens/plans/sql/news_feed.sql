-- uses: news_provider_failover
WITH toks AS (
  SELECT query, rank, t.tok, t.i
  FROM news_provider_failover,
       unnest(regexp_extract_all(lower(title), '[\pL'']+')) WITH ORDINALITY AS t(tok, i)),
known AS (
  SELECT k.*, l.polarity, l.intensity, l.is_negation
  FROM toks k JOIN lexicon l ON l.word = k.tok),
ctx AS (
  SELECT *,
    lag(i, 1) OVER w AS i1, lag(intensity, 1) OVER w AS m1, lag(is_negation, 1) OVER w AS n1,
    lag(i, 2) OVER w AS i2, lag(is_negation, 2) OVER w AS n2
  FROM known WINDOW w AS (PARTITION BY query, rank ORDER BY i)),
contrib AS (
  SELECT query, rank, polarity,
    CASE WHEN i1 = i - 1 THEN m1 END AS m,
    CASE WHEN i1 = i - 1 THEN n1 END AS neg1,
    CASE WHEN i2 = i - 2 THEN n2 END AS neg2
  FROM ctx WHERE polarity IS NOT NULL),
scored AS (
  SELECT query, rank,
    avg(least(greatest(polarity * coalesce(m, 1.0)
      * CASE WHEN (CASE WHEN m IS NOT NULL THEN neg2 ELSE neg1 END) THEN -0.5 ELSE 1.0 END,
      -1.0), 1.0)) AS score
  FROM contrib GROUP BY 1, 2),
f AS (
  SELECT n.*, coalesce(s.score, 0.0) AS raw_score
  FROM news_provider_failover n LEFT JOIN scored s USING (query, rank))
SELECT query, rank, provider, title, publisher, link,
  CASE WHEN raw_score > 0.1 THEN 'POS' WHEN raw_score < -0.1 THEN 'NEG' ELSE 'NEU' END
    AS sentiment,
  floor(raw_score * 100 + 0.5) / 100 AS score
FROM f
