WITH r AS (
  SELECT fetched_at, body FROM social_payloads
  WHERE source = 'summary' AND status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'),
items AS (
  SELECT fetched_at, i AS pos, json_extract(body, '$[' || i || ']') AS it
  FROM r, range(CAST(least(json_array_length(body), 20) AS BIGINT)) AS t(i))
SELECT fetched_at, CAST(pos AS INTEGER) AS pos,
       coalesce(json_extract_string(it, '$.ticker'), '') AS ticker,
       CASE WHEN json_extract(it, '$.no_of_comments') IS NULL THEN 0
            ELSE TRY_CAST(json_extract_string(it, '$.no_of_comments') AS BIGINT) END AS count,
       CASE WHEN json_extract(it, '$.sentiment') IS NULL THEN 'Neutral'
            ELSE json_extract_string(it, '$.sentiment') END AS sentiment,
       CASE WHEN json_extract(it, '$.sentiment_score') IS NULL THEN 0.0
            ELSE TRY_CAST(json_extract_string(it, '$.sentiment_score') AS DOUBLE) END
         AS sentiment_score
FROM items
