WITH r AS (
  SELECT fetched_at, body FROM flight_payloads
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.states') = 'ARRAY'
    AND coalesce(list_bool_and(list_transform(json_extract(body, '$.states[*]'),
                                              lambda x: json_type(x) = 'ARRAY')), true)),
s AS (
  SELECT fetched_at, i AS pos, json_extract(body, '$.states[' || i || ']') AS st
  FROM r, range(CAST(json_array_length(body, '$.states') AS BIGINT)) AS t(i))
SELECT fetched_at, CAST(pos AS INTEGER) AS pos,
  json_extract_string(st, '$[1]') AS callsign, json_extract_string(st, '$[2]') AS origin,
  CASE WHEN json_type(st, '$[5]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract(st, '$[5]') AS DOUBLE) END AS lon,
  CASE WHEN json_type(st, '$[6]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract(st, '$[6]') AS DOUBLE) END AS lat,
  CASE WHEN json_type(st, '$[7]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract(st, '$[7]') AS DOUBLE) END AS altitude_m,
  CASE WHEN json_type(st, '$[9]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract(st, '$[9]') AS DOUBLE) END AS speed_ms,
  CASE WHEN json_type(st, '$[10]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract(st, '$[10]') AS DOUBLE) END AS heading
FROM s
