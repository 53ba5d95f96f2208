SELECT * FROM clean
