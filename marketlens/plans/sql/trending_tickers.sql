WITH r AS (
  SELECT channel, fetched_at, body FROM social_payloads
  WHERE source = 'forum' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.data.children') = 'ARRAY'),
posts AS (
  SELECT channel, fetched_at, i AS pos, row_number() OVER () AS post_id,
         coalesce(CASE WHEN json_extract(body, '$.data.children[' || i || '].data.title') IS NULL
                       THEN '' ELSE json_extract_string(body, '$.data.children[' || i || '].data.title') END, '')
         || ' ' ||
         coalesce(json_extract_string(body, '$.data.children[' || i || '].data.selftext'), '')
           AS text
  FROM r, range(CAST(least(json_array_length(body, '$.data.children'), 25) AS BIGINT)) AS t(i)),
words AS (
  SELECT channel, fetched_at, pos, post_id, w.word, w.k
  FROM posts, unnest(regexp_extract_all(text, '[\pL\pN_]+')) WITH ORDINALITY AS w(word, k)),
cands AS (
  SELECT channel, fetched_at, pos, word,
         row_number() OVER (PARTITION BY post_id ORDER BY k) - 1 AS word_pos
  FROM words WHERE regexp_full_match(word, '[A-Z]{1,5}')),
m AS (
  SELECT * FROM cands
  WHERE word NOT IN ('A', 'I', 'THE', 'AND', 'FOR', 'TO', 'IN', 'IS', 'OF', 'ON', 'IT', 'API',
                     'CEO', 'ETF', 'USA', 'DD', 'YOLO', 'WSB')),
c AS (
  SELECT channel, fetched_at, word AS ticker, count(*) AS count, min(pos) AS p0,
         arg_min(word_pos, (pos, word_pos)) AS w0
  FROM m GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY channel, fetched_at ORDER BY count DESC, p0, w0)
           AS rank FROM c)
SELECT channel, fetched_at, CAST(rank AS INTEGER) AS rank, ticker, count,
       'Neutral' AS sentiment, 0.0 AS sentiment_score
FROM ranked WHERE rank <= 20 AND count > 1
