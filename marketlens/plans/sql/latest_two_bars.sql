SELECT symbol,
       max(date) FILTER (WHERE rn = 1) AS last_date,
       max(close) FILTER (WHERE rn = 1) AS last_close,
       max(close) FILTER (WHERE rn = 2) AS prev_close,
       max(volume) FILTER (WHERE rn = 1) AS last_volume,
       count(*) AS n_bars
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn
      FROM clean WHERE date <= DATE '2027-01-08')
GROUP BY symbol
