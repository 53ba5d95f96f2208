WITH latest AS (
  SELECT symbol, statement, line_item, period_ends, amounts FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, statement, line_item
                                 ORDER BY fetched_at DESC) AS rn FROM statements)
  WHERE rn = 1),
cells AS (
  SELECT symbol, statement, line_item, i, period_ends[i] AS period_end, amounts[i] AS amount
  FROM latest, range(1, least(len(period_ends), len(amounts)) + 1) AS r(i))
SELECT symbol, statement, line_item, period_end, CAST(i AS INTEGER) AS period_rank, amount
FROM cells WHERE period_end IS NOT NULL AND amount IS NOT NULL AND (isfinite(amount) OR isinf(amount))
