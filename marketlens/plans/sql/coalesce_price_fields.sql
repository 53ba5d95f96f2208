-- uses: read_profiles
WITH v AS (
  SELECT symbol,
    coalesce(max(num) FILTER (WHERE kind = 'full' AND key = 'currentPrice'),
             max(num) FILTER (WHERE kind = 'full' AND key = 'regularMarketPrice')) AS full_price,
    coalesce(max(num) FILTER (WHERE kind = 'fast' AND key = 'lastPrice'),
             max(num) FILTER (WHERE kind = 'fast' AND key = 'last_price')) AS fast_price,
    coalesce(max(num) FILTER (WHERE kind = 'full' AND key = 'previousClose'),
             max(num) FILTER (WHERE kind = 'full' AND key = 'regularMarketPreviousClose'))
      AS full_prev,
    coalesce(max(num) FILTER (WHERE kind = 'fast' AND key = 'previousClose'),
             max(num) FILTER (WHERE kind = 'fast' AND key = 'previous_close')) AS fast_prev
  FROM read_profiles GROUP BY symbol)
SELECT symbol,
  CASE WHEN full_price IS NOT NULL AND full_price <> 0 THEN full_price ELSE fast_price END
    AS price,
  CASE WHEN full_prev IS NOT NULL AND full_prev <> 0 THEN full_prev ELSE fast_prev END
    AS prev_close
FROM v
