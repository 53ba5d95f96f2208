WITH ok AS (
  SELECT fetched_at, body FROM radar_payloads
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.radar.past') = 'ARRAY' AND json_array_length(body, '$.radar.past') > 0)
SELECT fetched_at,
  json_extract_string(body, '$.host') ||
    json_extract_string(body, '$.radar.past[' || (json_array_length(body, '$.radar.past') - 1) || '].path')
    AS url,
  to_timestamp(CAST(json_extract(body, '$.radar.past[' || (json_array_length(body, '$.radar.past') - 1) || '].time') AS DOUBLE))
    AS frame_ts
FROM ok
