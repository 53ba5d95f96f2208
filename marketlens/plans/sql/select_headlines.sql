WITH cur AS (
  SELECT provider, query, status, body FROM (
    SELECT *, row_number() OVER (PARTITION BY provider, query
                                 ORDER BY fetched_at DESC, status DESC NULLS LAST,
                                          body DESC NULLS LAST) AS rn
    FROM news_payloads WHERE fetched_at <= TIMESTAMPTZ '2027-01-09 00:00:00+00')
  WHERE rn = 1 AND status = 200 AND json_valid(body)),
newsapi AS (
  SELECT query, i AS pos, json_extract(body, '$.articles[' || i || ']') AS it
  FROM cur, range(CAST(json_array_length(body, '$.articles') AS BIGINT)) AS t(i)
  WHERE provider = 'newsapi' AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.articles') = 'ARRAY'),
finnhub_ok AS (
  SELECT * FROM cur WHERE provider = 'finnhub' AND json_type(body) = 'ARRAY'
    AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'),
                                              lambda x: json_type(x) = 'OBJECT')), true)),
finnhub AS (
  SELECT query, i AS pos, json_extract(body, '$[' || i || ']') AS it
  FROM finnhub_ok, range(CAST(json_array_length(body) AS BIGINT)) AS t(i)),
yahoo AS (
  SELECT query, i AS pos, json_extract(body, '$[' || i || ']') AS raw
  FROM cur, range(CAST(json_array_length(body) AS BIGINT)) AS t(i)
  WHERE provider = 'yahoo' AND json_type(body) = 'ARRAY'),
n1 AS (
  SELECT query, pos, json_extract_string(it, '$.title') AS title,
         coalesce(json_extract_string(it, '$.source.name'), 'News') AS publisher,
         coalesce(json_extract_string(it, '$.url'), '#') AS link,
         row_number() OVER (PARTITION BY query ORDER BY pos) AS k
  FROM newsapi),
f0 AS (
  SELECT query, pos, json_extract_string(it, '$.headline') AS title,
         coalesce(json_extract_string(it, '$.source'), 'Finnhub') AS publisher,
         coalesce(json_extract_string(it, '$.url'), '#') AS link,
         CAST(to_timestamp(TRY_CAST(json_extract_string(it, '$.datetime') AS DOUBLE))
              AS DATE) AS d
  FROM finnhub),
f1 AS (
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY pos) AS k FROM f0
  WHERE query = 'SPY' OR d BETWEEN DATE '2027-01-02' AND DATE '2027-01-09'),
y0 AS (
  SELECT query, pos,
         CASE WHEN json_type(raw, '$.content') = 'OBJECT' THEN json_extract(raw, '$.content')
              ELSE raw END AS rec
  FROM yahoo),
y1 AS (
  SELECT query, pos, coalesce(json_extract_string(rec, '$.title'), '') AS title,
         coalesce(json_extract_string(rec, '$.provider.displayName'),
                  json_extract_string(rec, '$.publisher'), 'News') AS publisher,
         coalesce(json_extract_string(rec, '$.clickThroughUrl.url'),
                  json_extract_string(rec, '$.canonicalUrl.url'),
                  json_extract_string(rec, '$.link'), '#') AS link,
         row_number() OVER (PARTITION BY query ORDER BY pos) AS k
  FROM y0),
kept AS (
  SELECT 'newsapi' AS provider, query, pos, title, publisher, link FROM n1
  WHERE k <= 10 AND title IS NOT NULL AND title <> '' AND title <> '[Removed]'
  UNION ALL
  SELECT 'finnhub', query, pos, title, publisher, link FROM f1
  WHERE k <= 10 AND title IS NOT NULL AND title <> ''
  UNION ALL
  SELECT 'yahoo', query, pos, title, publisher, link FROM y1 WHERE k <= 10)
SELECT provider, query,
       CAST(row_number() OVER (PARTITION BY provider, query ORDER BY pos) AS INTEGER) AS rank,
       title, publisher, link
FROM kept
