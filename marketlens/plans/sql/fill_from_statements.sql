-- uses: read_profiles, unpivot_statements
WITH lines AS (  -- every line that a symbol reports, its empty cells included
  SELECT * FROM (SELECT DISTINCT symbol, statement, line_item FROM statements)
  LEFT JOIN unpivot_statements USING (symbol, statement, line_item)),
lab AS (
  SELECT symbol, statement, line_item, period_rank, amount,
    CASE WHEN statement = 'income' AND line_item = 'Total Revenue' THEN 'rev'
         WHEN statement = 'income' AND line_item = 'Revenue' THEN 'rev'
         WHEN statement = 'income' AND line_item = 'Operating Revenue' THEN 'rev'
         WHEN statement = 'cashflow' AND line_item = 'Free Cash Flow' THEN 'fcf'
         WHEN statement = 'cashflow' AND line_item = 'Operating Cash Flow' THEN 'ocf' END AS metric,
    CASE line_item WHEN 'Total Revenue' THEN 0 WHEN 'Revenue' THEN 1
                   WHEN 'Operating Revenue' THEN 2 ELSE 0 END AS label_rank
  FROM lines),
first_label AS (
  SELECT symbol, metric, min(label_rank) AS best FROM lab WHERE metric IS NOT NULL
  GROUP BY 1, 2),
pick AS (
  SELECT f.symbol, f.metric,
         max(l.amount) FILTER (WHERE l.period_rank = 1) AS amount
  FROM first_label f JOIN lab l
    ON l.symbol = f.symbol AND l.metric = f.metric AND l.label_rank = f.best
  GROUP BY 1, 2),
prof AS (
  SELECT symbol,
    max(num) FILTER (WHERE key = 'totalRevenue') AS p_rev,
    max(num) FILTER (WHERE key = 'freeCashflow') AS p_fcf,
    max(num) FILTER (WHERE key = 'operatingCashflow') AS p_ocf
  FROM read_profiles WHERE kind = 'full' GROUP BY symbol)
SELECT p.symbol,
  CAST(trunc(coalesce(p.p_rev, (SELECT amount FROM pick WHERE pick.symbol = p.symbol AND metric = 'rev'))) AS BIGINT) AS total_revenue,
  CAST(trunc(coalesce(p.p_fcf, (SELECT amount FROM pick WHERE pick.symbol = p.symbol AND metric = 'fcf'))) AS BIGINT) AS free_cashflow,
  CAST(trunc(coalesce(p.p_ocf, (SELECT amount FROM pick WHERE pick.symbol = p.symbol AND metric = 'ocf'))) AS BIGINT) AS operating_cashflow
FROM prof p
