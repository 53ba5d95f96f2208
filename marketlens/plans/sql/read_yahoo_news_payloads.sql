WITH r AS (
  SELECT DISTINCT query, fetched_at, body FROM news_payloads
  WHERE provider = 'yahoo' AND status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'),
items AS (
  SELECT query, fetched_at, i AS pos, json_extract(body, '$[' || i || ']') AS it
  FROM r, range(CAST(json_array_length(body) AS BIGINT)) AS t(i)),
recs AS (
  SELECT query, fetched_at, pos,
         CASE WHEN json_type(it, '$.content') = 'OBJECT' THEN json_extract(it, '$.content')
              ELSE it END AS rec
  FROM items)
SELECT query, fetched_at, CAST(pos AS INTEGER) AS pos,
       json_extract_string(rec, '$.title') AS title,
       coalesce(json_extract_string(rec, '$.provider.displayName'),
                json_extract_string(rec, '$.publisher'), 'News') AS publisher,
       coalesce(json_extract_string(rec, '$.clickThroughUrl.url'),
                json_extract_string(rec, '$.canonicalUrl.url'),
                json_extract_string(rec, '$.link'), '#') AS link,
       coalesce(TRY_CAST(json_extract_string(rec, '$.pubDate') AS TIMESTAMPTZ),
                to_timestamp(TRY_CAST(json_extract_string(rec, '$.providerPublishTime')
                                      AS DOUBLE))) AS published_at
FROM recs
