WITH p AS (
  SELECT symbol, kind, fetched_at,
         regexp_replace(body, ':\s*(-?Infinity|NaN)(\s*[,}])', ': null\2', 'g') AS b
  FROM profiles WHERE status = 200),
usable AS (
  SELECT * FROM p WHERE json_valid(b) AND json_type(b) = 'OBJECT'),
latest AS (
  SELECT symbol, kind, fetched_at, b FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, kind ORDER BY fetched_at DESC, b DESC)
             AS rn FROM usable)
  WHERE rn = 1),
kv AS (
  SELECT symbol, kind, fetched_at, key,
         json_extract(b, '$."' || replace(key, '"', '\"') || '"') AS v
  FROM latest, unnest(json_keys(b)) AS t(key))
SELECT symbol, kind, key,
  CASE WHEN json_type(v) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'INTEGER')
         THEN CASE WHEN isfinite(TRY_CAST(CAST(v AS VARCHAR) AS DOUBLE))
                   THEN TRY_CAST(CAST(v AS VARCHAR) AS DOUBLE) END
       WHEN json_type(v) = 'VARCHAR'
         AND regexp_full_match(json_extract_string(v, '$'), '\s*[+-]?\d+(\.\d*)?([eE][+-]?\d+)?\s*')
         THEN CASE WHEN isfinite(TRY_CAST(trim(json_extract_string(v, '$')) AS DOUBLE))
                   THEN TRY_CAST(trim(json_extract_string(v, '$')) AS DOUBLE) END
  END AS num,
  CASE WHEN json_type(v) = 'VARCHAR' THEN json_extract_string(v, '$') END AS text,
  fetched_at
FROM kv
