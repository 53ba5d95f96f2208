"""Profile-derived fields: cleaned numbers, percent scaling, ratios, fund metrics,
statement fills and book value.

All functions read the current profile bags (``sources.profiles``) and work on
every symbol at once; statement fallbacks are joins on symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import r2, truthy, whole
from ..sources.profiles import first_num, num, text

# Percent-scaling rules and the profile keys each applies to.
RATIO_KEYS = ["returnOnEquity", "returnOnAssets", "profitMargins", "operatingMargins",
              "earningsGrowth", "revenueGrowth", "earningsQuarterlyGrowth",
              "shortPercentOfFloat", "payoutRatio", "annualReportExpenseRatio"]
DIVIDEND_KEYS = ["dividendYield"]
YIELD_KEYS = ["yield"]

# Statement labels tried in order for each fallback.
REVENUE_LABELS = ["Total Revenue", "Revenue", "Operating Revenue"]
EQUITY_LABELS = ["Total Stockholder Equity", "Stockholders Equity",
                 "Total Equity Gross Minority Interest"]
FREE_CASH_FLOW_LABELS = ["Free Cash Flow"]
OPERATING_CASH_FLOW_LABELS = ["Operating Cash Flow"]


def pct_ratio(x: Column, precise: bool = False) -> Column:
    """Round to 2 places, then x100 when the magnitude is at most 2.

    As displayed, the fraction is rounded before scaling (0.1234 shows as
    12.0); ``precise`` scales first (12.34).
    """
    n = x if precise else r2(x)
    return F.when(F.abs(n) <= 2, r2(n * 100)).otherwise(r2(n) if precise else n)


def pct_dividend(x: Column, precise: bool = False) -> Column:
    """Round to 2 places, then x100 when below 2 (``precise`` scales before rounding)."""
    n = x if precise else r2(x)
    return F.when(n < 2, r2(n * 100)).otherwise(r2(n) if precise else n)


def pct_yield(x: Column) -> Column:
    """x100 then round when the magnitude is below 2, else unchanged."""
    return F.when(F.abs(x) < 2, r2(x * 100)).otherwise(x)


RULES = {"ratio": (RATIO_KEYS, pct_ratio), "dividend": (DIVIDEND_KEYS, pct_dividend),
         "yield": (YIELD_KEYS, pct_yield)}


def clean_numeric_fields(long_profiles: DataFrame) -> DataFrame:
    """Profile values rounded to 2 places; missing and non-finite values give no row."""
    return (long_profiles.where(F.col("num").isNotNull())
            .select("symbol", "kind", "key", r2("num").alias("value")))


def scale_percent_fields(long_profiles: DataFrame) -> DataFrame:
    """Fractions to percents by the ratio, dividend and yield rules."""
    full = long_profiles.where((F.col("kind") == "full") & F.col("num").isNotNull())
    rule = F.lit(None).cast("string")
    pct = F.lit(None).cast("double")
    for name, (keys, fn) in RULES.items():
        hit = F.col("key").isin(keys)
        rule = F.when(hit, F.lit(name)).otherwise(rule)
        pct = F.when(hit, fn(F.col("num"))).otherwise(pct)
    return (full.where(F.col("key").isin(RATIO_KEYS + DIVIDEND_KEYS + YIELD_KEYS))
            .select("symbol", "key", rule.alias("rule"), "num", pct.alias("pct")))


def coalesce_price_fields(bags: DataFrame) -> DataFrame:
    """Price and previous close: full-bag aliases when truthy, else fast-bag aliases."""
    full_price = first_num(["currentPrice", "regularMarketPrice"], "full")
    fast_price = first_num(["lastPrice", "last_price"], "fast")
    full_prev = first_num(["previousClose", "regularMarketPreviousClose"], "full")
    fast_prev = first_num(["previousClose", "previous_close"], "fast")
    return bags.select("symbol", _full_else_fast(full_price, fast_price).alias("price"),
                       _full_else_fast(full_prev, fast_prev).alias("prev_close"))


def _full_else_fast(full_value: Column, fast_value: Column) -> Column:
    """The full-bag value when truthy, otherwise the fast-bag value (even 0 or null)."""
    return F.when(truthy(full_value), full_value).otherwise(fast_value)


RATIO_FIELDS = [  # output column, profile key
    ("peg", "pegRatio"), ("pb", "priceToBook"), ("beta", "beta"),
    ("trailing_eps", "trailingEps"), ("forward_eps", "forwardEps"),
    ("revenue_per_share", "revenuePerShare"), ("debt_to_equity", "debtToEquity"),
    ("current_ratio", "currentRatio"), ("quick_ratio", "quickRatio"),
    ("book_value", "bookValue"), ("target_mean_price", "targetMeanPrice"),
    ("short_ratio", "shortRatio"), ("ev_to_revenue", "enterpriseToRevenue"),
    ("ev_to_ebitda", "enterpriseToEbitda"),
]
PCT_FIELDS = [
    ("roe", "returnOnEquity"), ("roa", "returnOnAssets"), ("profit_margin", "profitMargins"),
    ("operating_margin", "operatingMargins"), ("earnings_growth", "earningsGrowth"),
    ("revenue_growth", "revenueGrowth"),
    ("earnings_quarterly_growth", "earningsQuarterlyGrowth"),
    ("short_pct_float", "shortPercentOfFloat"), ("payout_ratio", "payoutRatio"),
]
WHOLE_FIELDS = [
    ("total_revenue", "totalRevenue"), ("free_cashflow", "freeCashflow"),
    ("operating_cashflow", "operatingCashflow"),
    ("number_of_analysts", "numberOfAnalystOpinions"),
]
RATIO_COLUMNS = [
    "fpe", "peg", "pb", "div_yld", "roe", "beta", "trailing_eps", "forward_eps",
    "total_revenue", "revenue_per_share", "profit_margin", "operating_margin", "roa",
    "debt_to_equity", "current_ratio", "quick_ratio", "book_value", "free_cashflow",
    "operating_cashflow", "earnings_growth", "revenue_growth", "earnings_quarterly_growth",
    "target_mean_price", "recommendation_key", "recommendation_mean", "number_of_analysts",
    "short_pct_float", "short_ratio", "payout_ratio", "ev_to_revenue", "ev_to_ebitda",
]


def _profile_fields(precise: bool) -> dict[str, Column]:
    """Every ratio field as the full bag has it."""
    fwd = r2(num("forwardPE", "full"))
    cols = {"fpe": F.when(truthy(fwd), fwd).otherwise(r2(num("trailingPE", "full")))}
    for out, key in RATIO_FIELDS:
        cols[out] = r2(num(key, "full"))
    for out, key in PCT_FIELDS:
        cols[out] = pct_ratio(num(key, "full"), precise)
    cols["div_yld"] = pct_dividend(num("dividendYield", "full"), precise)
    for out, key in WHOLE_FIELDS:
        cols[out] = whole(num(key, "full"))
    rec_key = text("recommendationKey", "full")
    rec_key = F.when(F.length(rec_key) > 0, rec_key)
    cols["recommendation_key"] = rec_key
    cols["recommendation_mean"] = F.when(rec_key.isNull(), num("recommendationMean", "full"))
    return cols


def fundamental_ratios(bags: DataFrame, precise: bool = False) -> DataFrame:
    """Valuation, profitability, growth and analyst fields from the full bag.

    ``precise`` scales fractions to percent before rounding.
    """
    full = bags.where(F.col("full").isNotNull())
    cols = _profile_fields(precise)
    return full.select("symbol", *[cols[c].alias(c) for c in RATIO_COLUMNS])


def fund_metric_columns(precise: bool = False) -> list:
    """total_assets, yield_pct and expense_ratio as column expressions over the full bag.

    The expense ratio keeps the displayed double scaling: an annual-report
    ratio of 0.0095 becomes 1.0 by the ratio rule and then 100.0. With
    ``precise`` each fraction is scaled once (0.0095 gives 0.95).
    """
    annual = pct_ratio(num("annualReportExpenseRatio", "full"), precise)
    other = num("expenseRatio", "full")
    if precise:
        expense = F.when(truthy(annual), annual).otherwise(
            F.when(F.abs(other) < 2, r2(other * 100)).otherwise(r2(other)))
    else:
        e = F.when(truthy(annual), annual).otherwise(r2(other))
        expense = F.when(e.isNotNull() & (e < 2), r2(e * 100)).otherwise(e)
    return [whole(num("totalAssets", "full")).alias("total_assets"),
            pct_yield(num("yield", "full")).alias("yield_pct"), expense.alias("expense_ratio")]


def fund_metrics(bags: DataFrame, precise: bool = False) -> DataFrame:
    """Total assets, yield in percent and expense ratio in percent per full bag."""
    full = bags.where(F.col("full").isNotNull())
    return full.select("symbol", *fund_metric_columns(precise))


# Statement fallbacks: metric -> (statement, labels tried in order).
STATEMENT_FALLBACKS = {
    "s_rev": ("income", REVENUE_LABELS),
    "s_fcf": ("cashflow", FREE_CASH_FLOW_LABELS),
    "s_ocf": ("cashflow", OPERATING_CASH_FLOW_LABELS),
    "s_equity": ("balance", EQUITY_LABELS),
}


def statement_fallbacks(long_statements: DataFrame) -> DataFrame:
    """Latest amounts; ``long_statements`` has its empty cells, which tell a label is there.

    Returns symbol, s_rev, s_fcf, s_ocf, s_equity in one pass over the long statements.

    For each metric, the first label (in its order) that the symbol has wins,
    and its latest-period amount is taken; that amount is null when the
    latest cell is missing, without falling through to later labels.
    """
    metric = F.lit(None).cast("string")
    rank = F.lit(None).cast("int")
    for name, (statement, labels) in STATEMENT_FALLBACKS.items():
        for i, label in enumerate(labels):
            hit = (F.col("statement") == statement) & (F.col("line_item") == label)
            metric = F.when(hit, F.lit(name)).otherwise(metric)
            rank = F.when(hit, F.lit(i)).otherwise(rank)
    tagged = long_statements.select(
        "symbol", metric.alias("metric"), rank.alias("label_rank"),
        F.when(F.col("period_rank") == 1, F.col("amount")).alias("amount")).where(
        F.col("metric").isNotNull())
    per_label = tagged.groupBy("symbol", "metric", "label_rank").agg(
        F.max("amount").alias("amount"))
    picks = [F.min_by(F.when(F.col("metric") == m, F.col("amount")),
                      F.when(F.col("metric") == m, F.col("label_rank"))).alias(m)
             for m in STATEMENT_FALLBACKS]
    return per_label.groupBy("symbol").agg(*picks)


def _fills() -> dict:
    """Column expressions of the statement-filled fields over bag + fallback columns."""
    shares_out = num("sharesOutstanding", "full")
    shares = F.when(truthy(shares_out), shares_out).otherwise(num("floatShares", "full"))
    equity = whole("s_equity")
    computed = F.when(truthy(equity) & truthy(shares), r2(equity / shares))
    return {
        "total_revenue": whole(F.coalesce(num("totalRevenue", "full"), F.col("s_rev"))),
        "free_cashflow": whole(F.coalesce(num("freeCashflow", "full"), F.col("s_fcf"))),
        "operating_cashflow": whole(F.coalesce(num("operatingCashflow", "full"),
                                               F.col("s_ocf"))),
        "book_value": F.coalesce(r2(num("bookValue", "full")), computed),
    }


def with_fallbacks(bags: DataFrame, long_statements: DataFrame) -> DataFrame:
    """Full bags with the statement fallback columns attached (one join on symbol)."""
    full = bags.where(F.col("full").isNotNull())
    return full.join(statement_fallbacks(long_statements), "symbol", "left")


def fill_from_statements(bags: DataFrame, long_statements: DataFrame) -> DataFrame:
    """Revenue and cash flows from the profile, else from the latest statement period."""
    fills = _fills()
    return with_fallbacks(bags, long_statements).select(
        "symbol", *[fills[c].alias(c) for c in ("total_revenue", "free_cashflow",
                                                "operating_cashflow")])


def book_value_per_share(bags: DataFrame, long_statements: DataFrame) -> DataFrame:
    """Book value from the profile, else latest equity / shares when both are truthy."""
    return with_fallbacks(bags, long_statements).select(
        "symbol", _fills()["book_value"].alias("book_value"))


def fundamentals_columns(precise: bool = False) -> list:
    """Every fundamentals field as one projection over bags with fallbacks attached."""
    cols = _profile_fields(precise)
    cols.update(_fills())
    return [cols[c].alias(c) for c in RATIO_COLUMNS]


def enterprise_value(bags: DataFrame) -> DataFrame:
    """Reported enterprise value, else market cap + debt - cash (cash 0 when null)."""
    full = bags.where(F.col("full").isNotNull())
    cap = num("marketCap", "full")
    debt = num("totalDebt", "full")
    cash = F.coalesce(num("cash", "full"), F.lit(0.0))
    derived = F.when(truthy(cap) & debt.isNotNull(), cap + debt - cash)
    return full.select("symbol", whole(F.coalesce(num("enterpriseValue", "full"), derived))
                       .alias("enterprise_value"))
