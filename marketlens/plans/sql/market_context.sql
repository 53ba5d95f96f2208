-- uses: benchmark_features, volatility_zscore
SELECT b.date, b.spy_return_5d, b.spy_return_20d, b.spy_trend, v.vix, v.vix_zscore
FROM benchmark_features b LEFT JOIN volatility_zscore v USING (date)
