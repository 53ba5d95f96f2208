SELECT symbol, date, open, high, low, close, volume FROM clean
WHERE date <= DATE '2027-01-08' AND date > DATE '2027-01-08' - INTERVAL 1 YEAR
