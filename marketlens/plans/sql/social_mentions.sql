-- uses: trending_tickers
WITH ls AS (
  SELECT fetched_at, status, body FROM social_payloads
  WHERE source = 'summary' AND fetched_at <= TIMESTAMPTZ '2027-01-09 00:00:00+00'
  ORDER BY fetched_at DESC, channel DESC, status DESC NULLS LAST, body DESC NULLS LAST
  LIMIT 1),
ok AS (
  SELECT fetched_at, body FROM ls
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'),
items AS (
  SELECT i AS pos, json_extract(body, '$[' || i || ']') AS it
  FROM ok, range(CAST(least(json_array_length(body), 20) AS BIGINT)) AS t(i)),
summary AS (
  SELECT CAST(pos + 1 AS INTEGER) AS rank,
         coalesce(json_extract_string(it, '$.ticker'), '') AS ticker,
         CASE WHEN json_extract(it, '$.no_of_comments') IS NULL THEN 0
              ELSE TRY_CAST(json_extract_string(it, '$.no_of_comments') AS BIGINT) END AS count,
         CASE WHEN json_extract(it, '$.sentiment') IS NULL THEN 'Neutral'
              ELSE json_extract_string(it, '$.sentiment') END AS sentiment,
         CASE WHEN json_extract(it, '$.sentiment_score') IS NULL THEN 0.0
              ELSE TRY_CAST(json_extract_string(it, '$.sentiment_score') AS DOUBLE) END
           AS sentiment_score,
         'summary' AS source
  FROM items),
lf AS (
  SELECT fetched_at FROM social_payloads
  WHERE source = 'forum' AND channel = 'stocks'
    AND fetched_at <= TIMESTAMPTZ '2027-01-09 00:00:00+00'
  ORDER BY fetched_at DESC, status DESC NULLS LAST, body DESC NULLS LAST LIMIT 1)
SELECT * FROM summary
UNION ALL
SELECT rank, ticker, count, sentiment, sentiment_score, 'forum' AS source
FROM trending_tickers
WHERE NOT EXISTS (SELECT 1 FROM ok) AND channel = 'stocks'
  AND fetched_at = (SELECT fetched_at FROM lf)
