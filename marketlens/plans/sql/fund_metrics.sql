-- uses: read_profiles
WITH v AS (
  SELECT symbol,
    max(num) FILTER (WHERE key = 'totalAssets') AS assets,
    max(num) FILTER (WHERE key = 'yield') AS yld,
    max(num) FILTER (WHERE key = 'annualReportExpenseRatio') AS annual,
    max(num) FILTER (WHERE key = 'expenseRatio') AS other
  FROM read_profiles WHERE kind = 'full' GROUP BY symbol),
s AS (
  SELECT *, floor(annual * 100 + 0.5) / 100 AS an FROM v),
e AS (
  SELECT *,
    CASE WHEN an IS NULL THEN NULL
         WHEN abs(an) <= 2 THEN floor(an * 100 * 100 + 0.5) / 100 ELSE an END AS annual_pct
  FROM s),
x AS (
  SELECT *, CASE WHEN annual_pct IS NOT NULL AND annual_pct <> 0 THEN annual_pct
                 ELSE floor(other * 100 + 0.5) / 100 END AS ex
  FROM e)
SELECT symbol, CAST(trunc(assets) AS BIGINT) AS total_assets,
  CASE WHEN abs(yld) < 2 THEN floor(yld * 100 * 100 + 0.5) / 100 ELSE yld END AS yield_pct,
  CASE WHEN ex IS NOT NULL AND ex < 2 THEN floor(ex * 100 * 100 + 0.5) / 100 ELSE ex END
    AS expense_ratio
FROM x
