-- uses: score_sentiment
SELECT provider, query, fetched_at, pos,
  CASE WHEN score > 0.1 THEN 'POS' WHEN score < -0.1 THEN 'NEG' ELSE 'NEU' END AS label,
  floor(score * 100 + 0.5) / 100 AS score_r2
FROM score_sentiment
