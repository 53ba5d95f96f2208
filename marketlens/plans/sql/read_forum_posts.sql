WITH r AS (
  SELECT channel, fetched_at, body FROM social_payloads
  WHERE source = 'forum' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.data.children') = 'ARRAY'),
posts AS (
  SELECT channel, fetched_at, i AS pos, json_extract(body, '$.data.children[' || i || ']') AS p
  FROM r, range(CAST(least(json_array_length(body, '$.data.children'), 25) AS BIGINT)) AS t(i))
SELECT channel, fetched_at, CAST(pos AS INTEGER) AS pos,
       CASE WHEN json_extract(p, '$.data.title') IS NULL THEN ''
            ELSE json_extract_string(p, '$.data.title') END AS title,
       coalesce(json_extract_string(p, '$.data.selftext'), '') AS selftext,
       coalesce(CASE WHEN json_extract(p, '$.data.title') IS NULL THEN ''
                     ELSE json_extract_string(p, '$.data.title') END, '') || ' ' ||
         coalesce(json_extract_string(p, '$.data.selftext'), '') AS text
FROM posts
