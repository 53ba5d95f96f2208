SELECT symbol, date, CAST(month(date) AS INTEGER) AS month,
       CAST(isodow(date) - 1 AS INTEGER) AS day_of_week
FROM clean
