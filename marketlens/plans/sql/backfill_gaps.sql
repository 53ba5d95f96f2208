-- Runs of exchange sessions without a clean bar, by marking every missed session.
WITH bars_held AS (SELECT * FROM clean WHERE date <= DATE '2027-01-08'),
zones AS (SELECT symbol, arg_max(tz, date) AS zone, min(date) AS first_date
          FROM bars_held GROUP BY symbol),
sessions AS (
  SELECT zone, date, row_number() OVER (PARTITION BY zone ORDER BY date) AS n
  FROM (SELECT DISTINCT z.zone, b.date FROM bars_held b JOIN zones z USING (symbol))),
missed AS (
  SELECT z.symbol, s.date, s.n - row_number() OVER (PARTITION BY z.symbol ORDER BY s.date) AS run
  FROM zones z JOIN sessions s ON s.zone = z.zone AND s.date > z.first_date
  WHERE NOT EXISTS (SELECT 1 FROM bars_held b WHERE b.symbol = z.symbol AND b.date = s.date))
SELECT symbol, min(date) AS gap_start, max(date) AS gap_end, count(*) AS n_sessions
FROM missed GROUP BY symbol, run
