-- uses: read_profiles
WITH v AS (
  SELECT symbol,
    max(num) FILTER (WHERE key = 'forwardPE') AS "forwardPE",
    max(num) FILTER (WHERE key = 'trailingPE') AS "trailingPE",
    max(num) FILTER (WHERE key = 'dividendYield') AS "dividendYield",
    max(num) FILTER (WHERE key = 'recommendationMean') AS "recommendationMean",
    max(num) FILTER (WHERE key = 'pegRatio') AS "pegRatio",
    max(num) FILTER (WHERE key = 'priceToBook') AS "priceToBook",
    max(num) FILTER (WHERE key = 'beta') AS "beta",
    max(num) FILTER (WHERE key = 'trailingEps') AS "trailingEps",
    max(num) FILTER (WHERE key = 'forwardEps') AS "forwardEps",
    max(num) FILTER (WHERE key = 'revenuePerShare') AS "revenuePerShare",
    max(num) FILTER (WHERE key = 'debtToEquity') AS "debtToEquity",
    max(num) FILTER (WHERE key = 'currentRatio') AS "currentRatio",
    max(num) FILTER (WHERE key = 'quickRatio') AS "quickRatio",
    max(num) FILTER (WHERE key = 'bookValue') AS "bookValue",
    max(num) FILTER (WHERE key = 'targetMeanPrice') AS "targetMeanPrice",
    max(num) FILTER (WHERE key = 'shortRatio') AS "shortRatio",
    max(num) FILTER (WHERE key = 'enterpriseToRevenue') AS "enterpriseToRevenue",
    max(num) FILTER (WHERE key = 'enterpriseToEbitda') AS "enterpriseToEbitda",
    max(num) FILTER (WHERE key = 'returnOnEquity') AS "returnOnEquity",
    max(num) FILTER (WHERE key = 'returnOnAssets') AS "returnOnAssets",
    max(num) FILTER (WHERE key = 'profitMargins') AS "profitMargins",
    max(num) FILTER (WHERE key = 'operatingMargins') AS "operatingMargins",
    max(num) FILTER (WHERE key = 'earningsGrowth') AS "earningsGrowth",
    max(num) FILTER (WHERE key = 'revenueGrowth') AS "revenueGrowth",
    max(num) FILTER (WHERE key = 'earningsQuarterlyGrowth') AS "earningsQuarterlyGrowth",
    max(num) FILTER (WHERE key = 'shortPercentOfFloat') AS "shortPercentOfFloat",
    max(num) FILTER (WHERE key = 'payoutRatio') AS "payoutRatio",
    max(num) FILTER (WHERE key = 'totalRevenue') AS "totalRevenue",
    max(num) FILTER (WHERE key = 'freeCashflow') AS "freeCashflow",
    max(num) FILTER (WHERE key = 'operatingCashflow') AS "operatingCashflow",
    max(num) FILTER (WHERE key = 'numberOfAnalystOpinions') AS "numberOfAnalystOpinions",
    max(text) FILTER (WHERE key = 'recommendationKey') AS rec_key
  FROM read_profiles WHERE kind = 'full' GROUP BY symbol)
SELECT symbol,
  CASE WHEN floor("forwardPE" * 100 + 0.5) / 100 <> 0 THEN floor("forwardPE" * 100 + 0.5) / 100 ELSE floor("trailingPE" * 100 + 0.5) / 100 END AS fpe,
  floor("pegRatio" * 100 + 0.5) / 100 AS peg,
  floor("priceToBook" * 100 + 0.5) / 100 AS pb,
  CASE WHEN floor("dividendYield" * 100 + 0.5) / 100 < 2 THEN floor(floor("dividendYield" * 100 + 0.5) / 100 * 100 * 100 + 0.5) / 100 ELSE floor("dividendYield" * 100 + 0.5) / 100 END AS div_yld,
  CASE WHEN abs(floor("returnOnEquity" * 100 + 0.5) / 100) <= 2 THEN floor(floor("returnOnEquity" * 100 + 0.5) / 100 * 100 * 100 + 0.5) / 100 ELSE floor("returnOnEquity" * 100 + 0.5) / 100 END AS roe,
  floor("beta" * 100 + 0.5) / 100 AS beta,
  floor("trailingEps" * 100 + 0.5) / 100 AS trailing_eps,
  floor("forwardEps" * 100 + 0.5) / 100 AS forward_eps,
  CAST(trunc("totalRevenue") AS BIGINT) AS total_revenue,
  floor("revenuePerShare" * 100 + 0.5) / 100 AS revenue_per_share,
  CASE WHEN abs(floor("profitMargins" * 100 + 0.5) / 100) <= 2 THEN floor(floor("profitMargins" * 100 + 0.5) / 100 * 100 * 100 + 0.5) / 100 ELSE floor("profitMargins" * 100 + 0.5) / 100 END AS profit_margin,
  CASE WHEN abs(floor("operatingMargins" * 100 + 0.5) / 100) <= 2 THEN floor(floor("operatingMargins" * 100 + 0.5) / 100 * 100 * 100 + 0.5) / 100 ELSE floor("operatingMargins" * 100 + 0.5) / 100 END AS operating_margin,
  CASE WHEN abs(floor("returnOnAssets" * 100 + 0.5) / 100) <= 2 THEN floor(floor("returnOnAssets" * 100 + 0.5) / 100 * 100 * 100 + 0.5) / 100 ELSE floor("returnOnAssets" * 100 + 0.5) / 100 END AS roa,
  floor("debtToEquity" * 100 + 0.5) / 100 AS debt_to_equity,
  floor("currentRatio" * 100 + 0.5) / 100 AS current_ratio,
  floor("quickRatio" * 100 + 0.5) / 100 AS quick_ratio,
  floor("bookValue" * 100 + 0.5) / 100 AS book_value,
  CAST(trunc("freeCashflow") AS BIGINT) AS free_cashflow,
  CAST(trunc("operatingCashflow") AS BIGINT) AS operating_cashflow,
  CASE WHEN abs(floor("earningsGrowth" * 100 + 0.5) / 100) <= 2 THEN floor(floor("earningsGrowth" * 100 + 0.5) / 100 * 100 * 100 + 0.5) / 100 ELSE floor("earningsGrowth" * 100 + 0.5) / 100 END AS earnings_growth,
  CASE WHEN abs(floor("revenueGrowth" * 100 + 0.5) / 100) <= 2 THEN floor(floor("revenueGrowth" * 100 + 0.5) / 100 * 100 * 100 + 0.5) / 100 ELSE floor("revenueGrowth" * 100 + 0.5) / 100 END AS revenue_growth,
  CASE WHEN abs(floor("earningsQuarterlyGrowth" * 100 + 0.5) / 100) <= 2 THEN floor(floor("earningsQuarterlyGrowth" * 100 + 0.5) / 100 * 100 * 100 + 0.5) / 100 ELSE floor("earningsQuarterlyGrowth" * 100 + 0.5) / 100 END AS earnings_quarterly_growth,
  floor("targetMeanPrice" * 100 + 0.5) / 100 AS target_mean_price,
  nullif(rec_key, '') AS recommendation_key,
  CASE WHEN nullif(rec_key, '') IS NULL THEN "recommendationMean" END AS recommendation_mean,
  CAST(trunc("numberOfAnalystOpinions") AS BIGINT) AS number_of_analysts,
  CASE WHEN abs(floor("shortPercentOfFloat" * 100 + 0.5) / 100) <= 2 THEN floor(floor("shortPercentOfFloat" * 100 + 0.5) / 100 * 100 * 100 + 0.5) / 100 ELSE floor("shortPercentOfFloat" * 100 + 0.5) / 100 END AS short_pct_float,
  floor("shortRatio" * 100 + 0.5) / 100 AS short_ratio,
  CASE WHEN abs(floor("payoutRatio" * 100 + 0.5) / 100) <= 2 THEN floor(floor("payoutRatio" * 100 + 0.5) / 100 * 100 * 100 + 0.5) / 100 ELSE floor("payoutRatio" * 100 + 0.5) / 100 END AS payout_ratio,
  floor("enterpriseToRevenue" * 100 + 0.5) / 100 AS ev_to_revenue,
  floor("enterpriseToEbitda" * 100 + 0.5) / 100 AS ev_to_ebitda
FROM v
