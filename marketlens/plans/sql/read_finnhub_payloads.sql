WITH r AS (
  SELECT DISTINCT query, fetched_at, body FROM news_payloads
  WHERE provider = 'finnhub' AND status = 200 AND json_valid(body)
    AND json_type(body) = 'ARRAY'),
ok AS (
  SELECT * FROM r
  WHERE coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'),
                                              lambda x: json_type(x) = 'OBJECT')), true)),
items AS (
  SELECT query, fetched_at, i AS pos, json_extract(body, '$[' || i || ']') AS it
  FROM ok, range(CAST(json_array_length(body) AS BIGINT)) AS t(i))
SELECT query, fetched_at, CAST(pos AS INTEGER) AS pos,
       json_extract_string(it, '$.headline') AS title,
       coalesce(json_extract_string(it, '$.source'), 'Finnhub') AS publisher,
       coalesce(json_extract_string(it, '$.url'), '#') AS link,
       to_timestamp(TRY_CAST(json_extract_string(it, '$.datetime') AS DOUBLE)) AS published_at
FROM items
