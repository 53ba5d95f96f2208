-- uses: read_profiles, unpivot_statements
WITH lines AS (  -- every line that a symbol reports, its empty cells included
  SELECT * FROM (SELECT DISTINCT symbol, statement, line_item FROM statements)
  LEFT JOIN unpivot_statements USING (symbol, statement, line_item)),
lab AS (
  SELECT symbol, period_rank, amount,
    CASE line_item WHEN 'Total Stockholder Equity' THEN 0 WHEN 'Stockholders Equity' THEN 1
                   WHEN 'Total Equity Gross Minority Interest' THEN 2 END AS label_rank
  FROM lines WHERE statement = 'balance'),
first_label AS (
  SELECT symbol, min(label_rank) AS best FROM lab WHERE label_rank IS NOT NULL GROUP BY 1),
equity AS (
  SELECT f.symbol, trunc(max(l.amount) FILTER (WHERE l.period_rank = 1)) AS equity
  FROM first_label f JOIN lab l ON l.symbol = f.symbol AND l.label_rank = f.best
  GROUP BY 1),
prof AS (
  SELECT symbol,
    max(num) FILTER (WHERE key = 'bookValue') AS bv,
    max(num) FILTER (WHERE key = 'sharesOutstanding') AS so,
    max(num) FILTER (WHERE key = 'floatShares') AS fs
  FROM read_profiles WHERE kind = 'full' GROUP BY symbol),
j AS (
  SELECT p.symbol, p.bv, CASE WHEN p.so IS NOT NULL AND p.so <> 0 THEN p.so ELSE p.fs END AS shares,
         e.equity
  FROM prof p LEFT JOIN equity e USING (symbol))
SELECT symbol, coalesce(floor(bv * 100 + 0.5) / 100,
  CASE WHEN equity IS NOT NULL AND equity <> 0 AND shares IS NOT NULL AND shares <> 0
       THEN floor(equity / shares * 100 + 0.5) / 100 END) AS book_value
FROM j
