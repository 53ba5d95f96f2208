WITH latest AS (
  SELECT fetched_at, status, body FROM mover_payloads
  WHERE fetched_at <= TIMESTAMPTZ '2027-01-09 00:00:00+00'
  ORDER BY fetched_at DESC LIMIT 1),
r AS (
  SELECT fetched_at, body FROM latest
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.most_actively_traded') = 'ARRAY'),
items AS (
  SELECT fetched_at, i AS pos, json_extract(body, '$.most_actively_traded[' || i || ']') AS it
  FROM r, range(CAST(least(json_array_length(body, '$.most_actively_traded'), 20) AS BIGINT))
       AS t(i)),
f AS (
  SELECT pos, coalesce(json_extract_string(it, '$.ticker'), '') AS ticker,
         json_extract(it, '$.price') IS NULL AS p_missing, json_extract_string(it, '$.price') AS p,
         json_extract(it, '$.change_amount') IS NULL AS c_missing,
         json_extract_string(it, '$.change_amount') AS c,
         json_extract(it, '$.change_percentage') IS NULL AS q_missing,
         replace(json_extract_string(it, '$.change_percentage'), '%', '') AS q,
         json_extract(it, '$.volume') IS NULL AS v_missing, json_extract_string(it, '$.volume') AS v
  FROM items),
num AS (
  SELECT pos, ticker,
    CASE WHEN p_missing THEN 0.0 WHEN regexp_full_match(p, '\s*[+-]?\d+(\.\d*)?([eE][+-]?\d+)?\s*')
         THEN CAST(trim(p) AS DOUBLE) END AS price,
    CASE WHEN c_missing THEN 0.0 WHEN regexp_full_match(c, '\s*[+-]?\d+(\.\d*)?([eE][+-]?\d+)?\s*')
         THEN CAST(trim(c) AS DOUBLE) END AS change,
    CASE WHEN q_missing THEN 0.0 WHEN regexp_full_match(q, '\s*[+-]?\d+(\.\d*)?([eE][+-]?\d+)?\s*')
         THEN CAST(trim(q) AS DOUBLE) END AS change_pct,
    CASE WHEN v_missing THEN 0 WHEN regexp_full_match(v, '\s*[+-]?\d+\s*')
         THEN CAST(trim(v) AS BIGINT) END AS volume
  FROM f),
ok AS (
  SELECT * FROM num
  WHERE price IS NOT NULL AND change IS NOT NULL AND change_pct IS NOT NULL
    AND volume IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY volume DESC, pos) AS INTEGER) AS rank, ticker, price,
       change, change_pct, volume
FROM ok
