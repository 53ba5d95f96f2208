"""Technical indicators over each symbol's daily bars, all symbols at once.

Every function takes clean daily bars (symbol, date, open, high, low, close,
volume) and adds columns. Windows are partitioned by symbol and ordered by
date, so one shuffle by symbol serves all of them and the per-symbol work is
bounded by the trading calendar. The only non-window step is the EMA
recursion, which runs as one grouped pandas pass per symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import safe_div
from .windows import by_symbol, full, lag, row_index, with_mean, with_means

EPS = 1e-9

INDICATOR_COLUMNS = [
    "rsi", "stoch_rsi", "macd", "signal", "macd_hist", "sma20", "sma50", "sma200",
    "price_vs_sma50", "price_vs_sma200", "sma50_vs_sma200", "bb_position", "atr_pct",
    "vol_ratio", "momentum_5d", "momentum_20d", "month", "day_of_week",
]


def add_rsi(df: DataFrame, n: int = 14, out: str = "rsi") -> DataFrame:
    """Relative strength from simple means of gains and losses over n rows.

    The first move of each symbol counts as 0; a flat series gives 0.
    """
    move = F.coalesce(F.col("close") - lag("close"), F.lit(0.0))
    df = (df.withColumn("_gain", F.greatest(move, F.lit(0.0)))
            .withColumn("_loss", F.greatest(-move, F.lit(0.0))))
    df = with_means(df, {"_avg_gain": ("_gain", n), "_avg_loss": ("_loss", n)})
    rsi = F.lit(100.0) - F.lit(100.0) / (
        F.lit(1.0) + F.col("_avg_gain") / (F.col("_avg_loss") + F.lit(EPS)))
    return df.withColumn(out, rsi).drop("_gain", "_loss", "_avg_gain", "_avg_loss")


def add_stoch_rsi(df: DataFrame, n: int = 14, rsi: str = "rsi",
                  out: str = "stoch_rsi") -> DataFrame:
    """Where RSI sits between its n-row low and high (0 to 1)."""
    df = df.withColumns({"_lo": full(F.min, rsi, n), "_hi": full(F.max, rsi, n)})
    value = (F.col(rsi) - F.col("_lo")) / (F.col("_hi") - F.col("_lo") + F.lit(EPS))
    return df.withColumn(out, F.when(F.col("_lo").isNotNull(), value)).drop("_lo", "_hi")


def add_sma(df: DataFrame, ns=(20, 50, 200), col: str = "close") -> DataFrame:
    return with_means(df, {f"sma{n}": (col, n) for n in ns})


def add_trend_ratios(df: DataFrame) -> DataFrame:
    """Distance from the 50- and 200-row means, and the 50/200 cross state."""
    one = F.lit(1.0)
    return (df.withColumn("price_vs_sma50", safe_div("close", "sma50") - one)
              .withColumn("price_vs_sma200", safe_div("close", "sma200") - one)
              .withColumn("sma50_vs_sma200", safe_div("sma50", "sma200") - one))


def add_bollinger(df: DataFrame, n: int = 20, k: float = 2.0) -> DataFrame:
    """Bands at the n-row mean plus and minus k sample deviations, and the position."""
    df = df.withColumns({"_m": full(F.avg, "close", n), "_s": full(F.stddev_samp, "close", n)})
    df = (df.withColumn("bb_upper", F.col("_m") + F.lit(k) * F.col("_s"))
            .withColumn("bb_lower", F.col("_m") - F.lit(k) * F.col("_s")))
    pos = (F.col("close") - F.col("bb_lower")) / (
        F.col("bb_upper") - F.col("bb_lower") + F.lit(EPS))
    return df.withColumn("bb_position", pos).drop("_m", "_s")


def add_atr(df: DataFrame, n: int = 14) -> DataFrame:
    """True range, its n-row simple mean, and that mean as a fraction of close."""
    prev = lag("close")
    tr = F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - prev),
                    F.abs(F.col("low") - prev))
    df = df.withColumn("true_range", tr)
    df = with_mean(df, "true_range", n, "atr")
    return df.withColumn("atr_pct", safe_div("atr", "close"))


def add_volume_ratio(df: DataFrame, n: int = 20, out: str = "vol_ratio") -> DataFrame:
    """Volume over its n-row mean (current row included)."""
    df = with_mean(df, "volume", n, "_avg_vol")
    return df.withColumn(out, safe_div(F.col("volume").cast("double"), "_avg_vol")).drop(
        "_avg_vol")


def add_momentum(df: DataFrame, ns=(5, 20), prefix: str = "momentum_") -> DataFrame:
    return df.withColumns({f"{prefix}{n}d": safe_div("close", lag("close", n)) - F.lit(1.0)
                           for n in ns})


def add_calendar(df: DataFrame) -> DataFrame:
    """Month 1-12 and weekday with Monday = 0."""
    return (df.withColumn("month", F.month("date"))
              .withColumn("day_of_week", F.weekday("date")))


# ---------------------------------------------------------------- EMA ----

def _ema_frame_kernel(spans, signal_of, value_col):
    """Pandas kernel: EMAs of one symbol's series, seeded with the first value.

    e1 = x1; e = (1 - a) * previous + a * x with a = 2 / (span + 1).
    """

    def kernel(pdf):
        pdf = pdf.sort_values("date", kind="mergesort").reset_index(drop=True)
        x = pdf[value_col].astype("float64")
        for span in spans:
            pdf[f"ema{span}"] = x.ewm(span=span, adjust=False).mean()
        if signal_of is not None:
            fast, slow, sig = signal_of
            macd = pdf[f"ema{fast}"] - pdf[f"ema{slow}"]
            pdf["macd"] = macd
            pdf["signal"] = macd.ewm(span=sig, adjust=False).mean()
            pdf["macd_hist"] = pdf["macd"] - pdf["signal"]
        return pdf

    return kernel


def add_ema(df: DataFrame, spans=(12, 26), macd=(12, 26, 9), value_col: str = "close",
            key: str = "symbol") -> DataFrame:
    """Add ema{span} columns (and macd, signal, macd_hist when ``macd`` is given).

    The recursion has no window frame, so each symbol's rows go through one
    grouped pandas pass. A group is one symbol's daily history, bounded by the
    calendar (about 250 rows a year), never by data volume.
    """
    spans = sorted(set(spans) | (set(macd[:2]) if macd else set()))
    fields = list(df.schema.fields)
    extra = [T.StructField(f"ema{s}", T.DoubleType()) for s in spans]
    if macd:
        extra += [T.StructField(c, T.DoubleType()) for c in ("macd", "signal", "macd_hist")]
    schema = T.StructType(fields + extra)
    kernel = _ema_frame_kernel(spans, macd, value_col)
    # An explicit partition count keeps the Python work spread over the cluster
    # (adaptive execution would otherwise merge small shuffle partitions), and
    # the windows that follow reuse this partitioning by symbol.
    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, key).groupBy(key).applyInPandas(kernel, schema)


# ------------------------------------------------------ whole table ----

def indicator_columns(df: DataFrame) -> DataFrame:
    """All indicators, before completeness filtering. EMAs seed at each symbol's first row."""
    df = add_ema(df)
    df = add_rsi(df)
    df = add_stoch_rsi(df)
    df = add_sma(df)
    df = add_trend_ratios(df)
    df = add_bollinger(df)
    df = add_atr(df)
    df = add_volume_ratio(df)
    df = add_momentum(df)
    return add_calendar(df)


def is_complete(cols) -> Column:
    """Whether a row has a value in every one of ``cols``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def complete_rows(df: DataFrame, cols) -> DataFrame:
    return df.where(is_complete(cols))


def indicator_table(bars: DataFrame) -> DataFrame:
    """Every indicator per (symbol, date), keeping rows where all of them exist."""
    df = indicator_columns(bars.select("symbol", "date", "open", "high", "low", "close",
                                       "volume"))
    df = complete_rows(df, INDICATOR_COLUMNS + ["open", "high", "low", "close", "volume"])
    return df.select("symbol", "date", "close", *INDICATOR_COLUMNS)


__all__ = [
    "add_rsi", "add_stoch_rsi", "add_sma", "add_trend_ratios", "add_bollinger", "add_atr",
    "add_volume_ratio", "add_momentum", "add_calendar", "add_ema", "indicator_table",
    "indicator_columns", "complete_rows", "INDICATOR_COLUMNS", "row_index", "by_symbol",
]
