SELECT symbol, count(*) AS n_bars FROM clean
WHERE date <= DATE '2027-01-08' AND date > DATE '2027-01-08' - INTERVAL 5 YEAR
GROUP BY symbol HAVING count(*) >= 500
