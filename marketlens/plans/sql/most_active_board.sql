-- uses: most_active_vendor, most_active_from_bars
SELECT rank, ticker, price, change, change_pct, volume, 'vendor' AS source
FROM most_active_vendor
UNION ALL
SELECT rank, ticker, price, change, change_pct, volume, 'bars' AS source
FROM most_active_from_bars WHERE NOT EXISTS (SELECT 1 FROM most_active_vendor)
