WITH r AS (
  SELECT fetched_at, body FROM flight_payloads
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.states') = 'ARRAY'
    AND coalesce(list_bool_and(list_transform(json_extract(body, '$.states[*]'),
                                              lambda x: json_type(x) = 'ARRAY')), true)),
s AS (
  SELECT fetched_at, i AS pos, json_extract(body, '$.states[' || i || ']') AS st
  FROM r, range(CAST(json_array_length(body, '$.states') AS BIGINT)) AS t(i)),
v AS (
  SELECT fetched_at, pos, json_extract_string(st, '$[1]') AS callsign,
    json_extract_string(st, '$[2]') AS origin,
    CASE WHEN json_type(st, '$[5]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(st, '$[5]') AS DOUBLE) END AS lon,
    CASE WHEN json_type(st, '$[6]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(st, '$[6]') AS DOUBLE) END AS lat,
    CASE WHEN json_type(st, '$[7]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(st, '$[7]') AS DOUBLE) END AS alt,
    CASE WHEN json_type(st, '$[9]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(st, '$[9]') AS DOUBLE) END AS spd,
    CASE WHEN json_type(st, '$[10]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(st, '$[10]') AS DOUBLE) END AS heading
  FROM s),
box AS (
  SELECT *, row_number() OVER (PARTITION BY fetched_at ORDER BY pos) AS k FROM v
  WHERE lat BETWEEN 24 AND 50 AND lon BETWEEN -125 AND -66)
SELECT fetched_at, CAST(pos AS INTEGER) AS pos,
  CASE WHEN callsign IS NULL OR callsign = '' THEN 'N/A' ELSE trim(callsign, ' ') END AS callsign,
  origin, lat, lon,
  CASE WHEN alt IS NULL OR alt = 0 THEN 0 ELSE CAST(floor(alt * 3.28084 + 0.5) AS BIGINT) END
    AS altitude_ft,
  CASE WHEN spd IS NULL OR spd = 0 THEN 0 ELSE CAST(floor(spd * 1.94384 + 0.5) AS BIGINT) END
    AS speed_kt,
  coalesce(heading, 0.0) AS heading
FROM box WHERE k <= 400 AND lat <> 0 AND lon <> 0
