"""Quote fields with their fallbacks: price, session range, volumes, averages,
candles and chart series, for every symbol at once.

Bar-derived inputs are reduced per symbol first (rank filters keep only the
last few bars of each symbol before any shuffle), then joined on symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import r2, truthy, whole
from ..functions.timefn import local_wall_time
from ..sources.profiles import first_num, num, text
from ..sources.bars import bars_window

# Exact decimal type for means that feed rounded outputs or truncation.
EXACT_TYPE = "decimal(38,12)"

CANDLE_FIELDS = ["dates", "open", "high", "low", "close", "volume"]


def recent_bar_stats(clean: DataFrame, as_of, n: int = 5) -> DataFrame:
    """Per symbol from its last ``n`` bars up to ``as_of``: last bar fields, the
    close before it, and the mean of the non-null volumes."""
    df = bars_window(clean, as_of)
    w = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    top = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    last = F.col("_rn") == 1
    return top.groupBy("symbol").agg(
        F.max(F.when(last, F.col("close"))).alias("last_close"),
        F.max(F.when(F.col("_rn") == 2, F.col("close"))).alias("prev_close"),
        F.max(F.when(last, F.col("open"))).alias("last_open"),
        F.max(F.when(last, F.col("high"))).alias("last_high"),
        F.max(F.when(last, F.col("low"))).alias("last_low"),
        F.max(F.when(last, F.col("volume"))).alias("last_volume"),
        F.avg(F.col("volume").cast(EXACT_TYPE)).alias("mean_volume"),
        F.count(F.lit(1)).alias("n_recent"))


def resolve_price(prices: DataFrame, stats: DataFrame) -> DataFrame:
    """Profile price and previous close, both replaced from bars when either is missing.

    ``prices`` is coalesce_price_fields output; ``stats`` is recent_bar_stats.
    """
    df = prices.join(stats.select("symbol", "last_close", "prev_close")
                     .withColumnRenamed("prev_close", "bar_prev"), "symbol", "full")
    use_bars = (F.col("price").isNull() | F.col("prev_close").isNull()) & F.col(
        "last_close").isNotNull()
    price = F.when(use_bars, F.col("last_close")).otherwise(F.col("price"))
    prev = F.when(use_bars, F.coalesce("bar_prev", "last_close")).otherwise(F.col("prev_close"))
    df = df.select("symbol", price.alias("price"), prev.alias("prev_close"),
                   F.when(use_bars, F.lit("bars")).otherwise(F.lit("profile")).alias("source"))
    change = F.when(truthy("price") & truthy("prev_close"),
                    F.col("price") - F.col("prev_close")).otherwise(F.lit(0.0))
    df = df.withColumn("change", change)
    pct = F.when(truthy("prev_close") & truthy("change"),
                 F.col("change") / F.col("prev_close") * F.lit(100.0)).otherwise(F.lit(0.0))
    return df.select("symbol", "price", "prev_close", "change", pct.alias("change_pct"),
                     "source")


def session_range(bags: DataFrame, session_5m: DataFrame, stats: DataFrame) -> DataFrame:
    """Open, high and low: profile, else the last 5m session, else the last daily bar."""
    prof = bags.where(F.col("full").isNotNull()).select(
        "symbol", first_num(["open", "regularMarketOpen"], "full").alias("p_open"),
        first_num(["dayHigh", "regularMarketDayHigh"], "full").alias("p_high"),
        first_num(["dayLow", "regularMarketDayLow"], "full").alias("p_low"))
    sess = session_5m.groupBy("symbol").agg(
        F.min_by("open", "ts").alias("s_open"), F.max("high").alias("s_high"),
        F.min("low").alias("s_low"))
    daily = stats.select("symbol", "last_open", "last_high", "last_low")
    df = prof.join(sess, "symbol", "full").join(daily, "symbol", "full")
    return df.select(
        "symbol",
        r2(F.coalesce("p_open", "s_open", "last_open")).alias("open"),
        r2(F.coalesce("p_high", "s_high", "last_high")).alias("day_high"),
        r2(F.coalesce("p_low", "s_low", "last_low")).alias("day_low"))


def volume_stats(bags: DataFrame, stats: DataFrame) -> DataFrame:
    """Volume and average volume from the profile, falling back to recent bars."""
    prof = bags.where(F.col("full").isNotNull()).select(
        "symbol", num("volume", "full").alias("p_vol"),
        first_num(["averageVolume", "regularMarketVolume"], "full").alias("p_avg"))
    df = prof.join(stats.select("symbol", "last_volume", "mean_volume", "n_recent"), "symbol",
                   "full")
    volume = F.when(truthy("p_vol"), whole("p_vol")).otherwise(F.col("last_volume"))
    avg = F.when(truthy("p_avg"), F.col("p_avg")).otherwise(F.col("p_vol"))
    avg = F.coalesce(whole(avg), F.when(F.col("n_recent") > 0, whole("mean_volume")))
    return df.select("symbol", volume.cast("bigint").alias("volume"),
                     avg.cast("bigint").alias("avg_volume"))


def trailing_averages(bags: DataFrame, clean: DataFrame, as_of) -> DataFrame:
    """50- and 200-day averages: profile values, else exact means of the last year's closes."""
    year = bars_window(clean, as_of, years=1)
    w = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    top = year.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 200)
    closes = top.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(F.col("_rn") <= 50, F.col("close").cast(EXACT_TYPE))).alias("m50"),
        F.avg(F.col("close").cast(EXACT_TYPE)).alias("m200"))
    prof = bags.where(F.col("full").isNotNull()).select(
        "symbol", r2(num("fiftyDayAverage", "full")).alias("p50"),
        r2(num("twoHundredDayAverage", "full")).alias("p200"))
    df = prof.join(closes, "symbol", "full")
    fill = (F.col("p50").isNull() | F.col("p200").isNull()) & (F.coalesce("n", F.lit(0)) >= 50)
    fifty = F.when(F.col("p50").isNull() & fill, r2(F.col("m50").cast("double"))).otherwise(
        F.col("p50"))
    two = F.when(F.col("p200").isNull() & fill & (F.col("n") >= 200),
                 r2(F.col("m200").cast("double"))).otherwise(F.col("p200"))
    return df.select("symbol", fifty.alias("fifty_day_avg"), two.alias("two_hundred_day_avg"))


def recent_candles(clean: DataFrame, symbols: DataFrame, as_of, n: int = 30) -> DataFrame:
    """The last ``n`` daily candles of the past year as parallel arrays, oldest first.

    ``symbols`` lists every symbol that gets a row; symbols without bars in
    the year get empty arrays.
    """
    year = bars_window(clean, as_of, years=1)
    w = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    top = year.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    item = F.struct(F.col("date").alias("d"), F.date_format("date", "yyyy-MM-dd").alias("dates"),
                    r2("open").alias("open"), r2("high").alias("high"), r2("low").alias("low"),
                    r2("close").alias("close"), F.col("volume").alias("volume"))
    packed = top.groupBy("symbol").agg(F.sort_array(F.collect_list(item)).alias("c"))
    arrays = packed.select("symbol", *[F.col(f"c.{f}").alias(f) for f in CANDLE_FIELDS])
    out = symbols.select("symbol").distinct().join(arrays, "symbol", "left")
    empty = {"dates": "array<string>", "open": "array<double>", "high": "array<double>",
             "low": "array<double>", "close": "array<double>", "volume": "array<bigint>"}
    return out.select("symbol", *[F.coalesce(F.col(f), F.array().cast(t)).alias(f)
                                  for f, t in empty.items()])


def sparklines(clean_1m: DataFrame, n: int = 50) -> DataFrame:
    """Last ``n`` one-minute closes per symbol, oldest first, rounded to cents."""
    w = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    top = clean_1m.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    packed = top.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct("ts", r2("close").alias("c")))).alias("p"))
    return packed.select("symbol", F.col("p.c").alias("closes"),
                         F.size("p").cast("int").alias("n_points"))


def chart_series(session_5m: DataFrame, year_bars: DataFrame) -> DataFrame:
    """Labels and rounded closes: the last 5m session (HH:mm) and the year (yyyy-MM-dd)."""
    sess = session_5m.select(
        "symbol", F.lit("session").alias("grain"), F.col("ts").alias("t"),
        F.date_format(local_wall_time("ts", "tz"), "HH:mm").alias("label"),
        r2("close").alias("price"))
    year = year_bars.select(
        "symbol", F.lit("year").alias("grain"), F.col("date").cast("timestamp").alias("t"),
        F.date_format("date", "yyyy-MM-dd").alias("label"), r2("close").alias("price"))
    both = sess.unionByName(year)
    packed = both.groupBy("symbol", "grain").agg(
        F.sort_array(F.collect_list(F.struct("t", "label", "price"))).alias("p"))
    return packed.select("symbol", "grain", F.col("p.label").alias("labels"),
                         F.col("p.price").alias("prices"))


def quote_identity(bags: DataFrame) -> DataFrame:
    """Name, type, currency, exchange, sector, industry, bid/ask and profile-only figures."""
    def filled(c):
        return F.when(F.length(c) > 0, c)
    return bags.where(F.col("full").isNotNull()).select(
        "symbol",
        F.coalesce(text("longName", "full"), text("shortName", "full")).alias("_name"),
        F.coalesce(text("quoteType", "full"), F.lit("EQUITY")).alias("quote_type"),
        F.coalesce(text("currency", "full"), F.lit("USD")).alias("currency"),
        F.coalesce(text("exchange", "full"), F.lit("")).alias("exchange"),
        F.coalesce(filled(text("sector", "full")), F.lit("—")).alias("sector"),
        F.coalesce(filled(text("industry", "full")), F.lit("—")).alias("industry"),
        first_num(["bid", "bidPrice"], "full").alias("bid"),
        first_num(["ask", "askPrice"], "full").alias("ask"),
        whole(num("marketCap", "full")).alias("market_cap"),
        r2(num("trailingPE", "full")).alias("pe_ratio"),
        r2(num("fiftyTwoWeekHigh", "full")).alias("high_52w"),
        r2(num("fiftyTwoWeekLow", "full")).alias("low_52w"))


QUOTE_COLUMNS = [
    "symbol", "name", "quote_type", "currency", "exchange", "sector", "industry", "price",
    "change", "change_pct", "open", "day_high", "day_low", "bid", "ask", "volume", "avg_volume",
    "market_cap", "enterprise_value", "pe_ratio", "high_52w", "low_52w", "fifty_day_avg",
    "two_hundred_day_avg",
]
