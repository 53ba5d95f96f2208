WITH members AS (
  SELECT upper(trim(symbol)) AS symbol, min(pos) AS pos, min(display_name) AS display_name
  FROM universes WHERE universe = 'active' GROUP BY 1)
SELECT c.symbol, c.date, m.pos, coalesce(m.display_name, c.symbol) AS display_name, c.close,
       c.volume
FROM clean c JOIN members m USING (symbol)
