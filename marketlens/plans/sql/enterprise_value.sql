-- uses: read_profiles
WITH v AS (
  SELECT symbol,
    max(num) FILTER (WHERE key = 'enterpriseValue') AS ev,
    max(num) FILTER (WHERE key = 'marketCap') AS cap,
    max(num) FILTER (WHERE key = 'totalDebt') AS debt,
    max(num) FILTER (WHERE key = 'cash') AS cash
  FROM read_profiles WHERE kind = 'full' GROUP BY symbol)
SELECT symbol, CAST(trunc(coalesce(ev,
  CASE WHEN cap IS NOT NULL AND cap <> 0 AND debt IS NOT NULL
       THEN cap + debt - coalesce(cash, 0) END)) AS BIGINT) AS enterprise_value
FROM v
