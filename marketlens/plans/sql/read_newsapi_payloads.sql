WITH r AS (
  SELECT DISTINCT query, fetched_at, body FROM news_payloads
  WHERE provider = 'newsapi' AND status = 200 AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.articles') = 'ARRAY'),
items AS (
  SELECT query, fetched_at, i AS pos, json_extract(body, '$.articles[' || i || ']') AS it
  FROM r, range(CAST(json_array_length(body, '$.articles') AS BIGINT)) AS t(i))
SELECT query, fetched_at, CAST(pos AS INTEGER) AS pos,
       json_extract_string(it, '$.title') AS title,
       coalesce(json_extract_string(it, '$.source.name'), 'News') AS publisher,
       coalesce(json_extract_string(it, '$.url'), '#') AS link,
       TRY_CAST(json_extract_string(it, '$.publishedAt') AS TIMESTAMPTZ) AS published_at
FROM items
