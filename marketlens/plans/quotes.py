"""Jobs over profiles, statements and bars: fundamentals, quotes and boards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import display
from ..functions.numeric import pct_change, r2, rd
from ..operators import boards, fundamentals as fnd, quotes as q
from ..sources import bars as src
from ..sources import profiles as prof
from ..sources.statements import unpivot_statements as _unpivot
from ..tables import Tables
from .prices import AS_OF, clean_bars


def _bags(spark, root):
    return prof.wide_bags(Tables(spark, root).profiles)


def _long_statements(spark, root):
    return _unpivot(Tables(spark, root).statements)


def _reported_lines(spark, root):
    return _unpivot(Tables(spark, root).statements, empty_cells=True)


def _clean_intraday(spark, root):
    return src.clean_intraday_bars(Tables(spark, root).intraday_bars)


def read_profiles(spark: SparkSession, root: str) -> DataFrame:
    return prof.read_profiles(Tables(spark, root).profiles)


def unpivot_statements(spark: SparkSession, root: str) -> DataFrame:
    return _long_statements(spark, root)


def clean_numeric_fields(spark: SparkSession, root: str) -> DataFrame:
    return fnd.clean_numeric_fields(read_profiles(spark, root))


def scale_percent_fields(spark: SparkSession, root: str) -> DataFrame:
    return fnd.scale_percent_fields(read_profiles(spark, root))


def coalesce_price_fields(spark: SparkSession, root: str) -> DataFrame:
    return fnd.coalesce_price_fields(_bags(spark, root))


def fundamental_ratios(spark: SparkSession, root: str) -> DataFrame:
    return fnd.fundamental_ratios(_bags(spark, root))


def fund_metrics(spark: SparkSession, root: str) -> DataFrame:
    return fnd.fund_metrics(_bags(spark, root))


def fill_from_statements(spark: SparkSession, root: str) -> DataFrame:
    return fnd.fill_from_statements(_bags(spark, root), _reported_lines(spark, root))


def book_value_per_share(spark: SparkSession, root: str) -> DataFrame:
    return fnd.book_value_per_share(_bags(spark, root), _reported_lines(spark, root))


def enterprise_value(spark: SparkSession, root: str) -> DataFrame:
    return fnd.enterprise_value(_bags(spark, root))


def resolve_price(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    stats = q.recent_bar_stats(clean_bars(spark, root, as_of), as_of)
    return q.resolve_price(fnd.coalesce_price_fields(_bags(spark, root)), stats)


def session_range(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    stats = q.recent_bar_stats(clean_bars(spark, root, as_of), as_of)
    session = src.last_session(_clean_intraday(spark, root), "5m")
    return q.session_range(_bags(spark, root), session, stats)


def volume_stats(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    stats = q.recent_bar_stats(clean_bars(spark, root, as_of), as_of)
    return q.volume_stats(_bags(spark, root), stats)


def trailing_averages(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return q.trailing_averages(_bags(spark, root), clean_bars(spark, root, as_of, 1), as_of)


def _symbols_with_bars_or_profile(spark, root, clean):
    profiled = prof.read_profiles(Tables(spark, root).profiles).select("symbol")
    return clean.select("symbol").unionByName(profiled).distinct()


def recent_candles(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    clean = clean_bars(spark, root)
    symbols = _symbols_with_bars_or_profile(spark, root, clean)
    return q.recent_candles(clean, symbols, as_of)


def chart_series(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    session = src.last_session(_clean_intraday(spark, root), "5m")
    year = src.bars_window(clean_bars(spark, root, as_of, 1), as_of, years=1)
    return q.chart_series(session, year)


def sparklines(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    one_minute = _clean_intraday(spark, root).where(F.col("freq") == "1m")
    return q.sparklines(one_minute, n)


def quote_snapshot(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """The full quote for every symbol with a profile or bars."""
    clean = clean_bars(spark, root)
    bags = _bags(spark, root)
    stats = q.recent_bar_stats(clean, as_of)
    session = src.last_session(_clean_intraday(spark, root), "5m")
    price = q.resolve_price(fnd.coalesce_price_fields(bags), stats)
    rng = q.session_range(bags, session, stats)
    vol = q.volume_stats(bags, stats)
    avgs = q.trailing_averages(bags, clean, as_of)
    ev = fnd.enterprise_value(bags)
    ident = q.quote_identity(bags)
    symbols = clean.select("symbol").unionByName(bags.select("symbol")).distinct()
    df = (symbols.join(ident, "symbol", "left").join(price, "symbol", "left")
          .join(rng, "symbol", "left").join(vol, "symbol", "left")
          .join(ev, "symbol", "left").join(avgs, "symbol", "left"))
    p = r2("price")
    cols = {
        "name": F.coalesce("_name", "symbol"),
        "quote_type": F.coalesce("quote_type", F.lit("EQUITY")),
        "currency": F.coalesce("currency", F.lit("USD")),
        "exchange": F.coalesce("exchange", F.lit("")),
        "sector": F.coalesce("sector", F.lit("—")),
        "industry": F.coalesce("industry", F.lit("—")),
        "price": F.when(p != 0, p),
        "change": r2("change"),
        "change_pct": r2("change_pct"),
    }
    return df.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in q.QUOTE_COLUMNS])


def sector_performance(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """The day's move of every sector, weighted by market value, with its best symbol."""
    moves = quote_snapshot(spark, root, as_of).where("change_pct is not null")
    change = F.col("change_pct")
    value = F.when(F.col("market_cap") > 0, F.col("market_cap").cast("double"))
    return moves.groupBy("sector").agg(
        F.count("*").alias("n_symbols"), F.count_if(change > 0).alias("n_up"),
        F.count_if(change < 0).alias("n_down"),
        F.try_divide(F.sum(change * value), F.sum(value)).alias("change_pct"),
        F.min_by("symbol", F.struct(-change, "symbol")).alias("top_symbol"))


def fundamentals_snapshot(spark: SparkSession, root: str, as_of=AS_OF,
                          precise: bool = False) -> DataFrame:
    """Ratios, fund metrics, statement fills and the last 30 candles per full-bag symbol.

    All profile-derived fields are one projection over the full bags joined
    once to the statement fallbacks; the candles join once on symbol.
    """
    bags = _bags(spark, root)
    base = fnd.with_fallbacks(bags, _reported_lines(spark, root))
    fields = base.select("symbol", *fnd.fundamentals_columns(precise),
                         *fnd.fund_metric_columns(precise))
    candles = q.recent_candles(clean_bars(spark, root), base.select("symbol"), as_of)
    df = fields.join(candles, "symbol", "left")
    return df.select("symbol", *fnd.RATIO_COLUMNS, "total_assets", "yield_pct", "expense_ratio",
                     F.struct(*q.CANDLE_FIELDS).alias("candles"))


def board_labels(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Display labels of quote rows: direction, signed change, compact numbers, 52-week range."""
    quote = quote_snapshot(spark, root, as_of)
    change = F.col("change")
    return quote.select(
        "symbol", display.strip_first_caret(F.col("symbol")).alias("label"),
        F.when(change > 0, "pos").when(change < 0, "neg").otherwise("neu").alias("direction"),
        F.concat(F.when(change > 0, "+").otherwise(""), display.two_to_4(change))
        .alias("change_text"),
        display.big_number(F.col("volume")).alias("volume_text"),
        display.big_number(F.col("market_cap")).alias("cap_text"),
        F.concat(display.or_na(display.up_to_4(F.col("low_52w")), F.col("low_52w")),
                 F.lit(" - "),
                 display.or_na(display.up_to_4(F.col("high_52w")), F.col("high_52w")))
        .alias("range_52w"))


def market_overview_board(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """Index board from two sessions of one-minute bars, with a 50-point sparkline."""
    t = Tables(spark, root)
    members = boards.universe_members(t.universes, "indices")
    one_minute = src.clean_intraday_bars(
        src.of_symbols(t.intraday_bars.where(F.col("freq") == "1m"), members))
    firstlast = one_minute.groupBy("symbol").agg(
        F.max_by("close", "ts").alias("last"), F.min_by("close", "ts").alias("first"))
    spark_rows = q.sparklines(one_minute, n)
    fast = _bags(spark, root).select(
        "symbol", prof.first_num(["previousClose", "previous_close"], "fast").alias("fprev"))
    df = (members.join(firstlast, "symbol", "left").join(spark_rows, "symbol", "left")
          .join(fast, "symbol", "left"))
    prev = F.coalesce("fprev", "first")
    has = F.col("last").isNotNull()
    return df.select(
        "symbol", "pos", F.coalesce("display_name", "symbol").alias("display_name"),
        F.when(has, r2("last")).alias("price"),
        F.when(has, r2(F.col("last") - prev)).alias("change"),
        F.when(has, r2(pct_change(F.col("last"), prev))).alias("change_pct"),
        F.when(has, F.col("closes")).alias("sparkline"),
        F.when(~has, F.lit("No data")).alias("error"))


def commodity_fx_board(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Commodities and currency pairs: last daily close against the fast previous close."""
    t = Tables(spark, root)
    members = boards.universe_members(t.universes, "commodities_fx")
    last = src.bars_window(clean_bars(spark, root, as_of, members=members), as_of).groupBy(
        "symbol").agg(F.max_by("close", "date").alias("last"))
    fast = _bags(spark, root).select(
        "symbol", prof.first_num(["previousClose", "previous_close"], "fast").alias("fprev"))
    df = members.join(last, "symbol").join(fast, "symbol", "left")
    prev = F.coalesce("fprev", "last")
    fx = F.col("symbol").contains("=X")
    change = F.col("last") - prev
    return df.select(
        "symbol", "pos",
        F.when(fx, rd("last", 4)).otherwise(r2("last")).alias("price"),
        F.when(fx, rd(change, 4)).otherwise(r2(change)).alias("change"),
        r2(pct_change(F.col("last"), prev)).alias("change_pct"))


def ingest_intraday_bars(spark: SparkSession, root: str) -> DataFrame:
    """One clean minute bar per symbol, bar length and bar start."""
    return _clean_intraday(spark, root).select(*src.INTRADAY_COLUMNS)


def symbol_lookup(spark: SparkSession, root: str, symbols=None, as_of=AS_OF) -> DataFrame:
    """Quote, key fundamentals and news mood for the requested symbols at once.

    ``symbols`` defaults to the members of the 'active' watch list. A literal
    list becomes an IN filter that Catalyst pushes below the joins and
    aggregations to the scans.
    """
    from ..operators.headlines import scored_feed
    from ..operators.sentiment import overall_sentiment
    from .feeds import FEED_AS_OF
    t = Tables(spark, root)
    if symbols is None:
        wanted = boards.universe_members(t.universes, "active").select("symbol")
    else:
        names = sorted({s.strip().upper() for s in symbols})
        wanted = spark.createDataFrame([(s,) for s in names], "symbol string")
    quote = quote_snapshot(spark, root, as_of).select("symbol", "price", "change_pct",
                                                      "market_cap")
    funda = fundamentals_snapshot(spark, root, as_of).select("symbol", "fpe", "div_yld",
                                                             "book_value")
    feed = scored_feed(t.news_payloads, t.lexicon, FEED_AS_OF).withColumnRenamed(
        "query", "symbol")
    mood = overall_sentiment(feed, "symbol").select(
        "symbol", F.col("label").alias("news_label"), F.col("avg_score").alias("news_score"),
        "n_headlines")
    if symbols is not None:
        keep = F.col("symbol").isin(names)
        quote, funda, mood = quote.where(keep), funda.where(keep), mood.where(keep)
    df = (wanted.join(quote, "symbol", "left").join(funda, "symbol", "left")
          .join(mood, "symbol", "left"))
    return df.select("symbol", "price", "change_pct", "market_cap", "fpe", "div_yld",
                     "book_value", "news_label", "news_score",
                     F.coalesce("n_headlines", F.lit(0)).cast("bigint").alias("n_headlines"))
