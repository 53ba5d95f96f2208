-- uses: most_active_board, penny_screen, social_mentions
SELECT 'active' AS board, CAST(rank AS INTEGER) AS rank, ticker FROM most_active_board
WHERE rank <= 10
UNION ALL
SELECT 'penny', CAST(rank AS INTEGER), ticker FROM penny_screen WHERE rank <= 10
UNION ALL
SELECT 'social', CAST(rank AS INTEGER), ticker FROM social_mentions WHERE rank <= 10
