"""Model inputs: market context, feature rows, forward labels, training sets and folds.

Everything is a window over one symbol's rows in date order; the market
context (one row per benchmark date, so bounded by the calendar) is
broadcast to the indicator rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import safe_div
from .indicators import INDICATOR_COLUMNS, indicator_table
from .windows import full, lag, lead, with_mean

EPS = 1e-9
OWN_FEATURES = ["rsi", "stoch_rsi", "macd", "signal", "macd_hist", "price_vs_sma50",
                "price_vs_sma200", "sma50_vs_sma200", "bb_position", "atr_pct", "vol_ratio",
                "momentum_5d", "momentum_20d", "month", "day_of_week"]
BENCHMARK_FEATURES = ["spy_return_5d", "spy_return_20d", "spy_trend"]
VOLATILITY_FEATURES = ["vix", "vix_zscore"]
CONTEXT_COLUMNS = BENCHMARK_FEATURES + VOLATILITY_FEATURES

# Horizons: forward rows, clip range, and the folds of walk-forward validation.
HORIZONS = {"30D": {"rows": 30, "clip": (-0.30, 0.30), "folds": 5, "ret": "ret_30d",
                    "up": "up_30d"},
            "1Y": {"rows": 252, "clip": (-0.50, 1.00), "folds": 4, "ret": "ret_1y",
                   "up": "up_1y"}}
MIN_1Y_ROWS = 200      # a 1Y model needs more than this many labelled rows
MIN_FOLD = 50          # smallest fold size for multi-fold validation
SINGLE_SPLIT = 0.75    # train share of the single split used below that


def benchmark_features(bench: DataFrame) -> DataFrame:
    """Benchmark 5- and 20-row returns and distance from its 50-row mean, per date."""
    df = bench.select("symbol", "date", "close")
    df = with_mean(df, "close", 50, "_m50")
    return df.select(
        "date",
        (safe_div("close", lag("close", 5)) - 1).alias("spy_return_5d"),
        (safe_div("close", lag("close", 20)) - 1).alias("spy_return_20d"),
        (safe_div("close", "_m50") - 1).alias("spy_trend"))


def volatility_zscore(vol: DataFrame, n: int = 30) -> DataFrame:
    """Volatility level and its n-row z-score on its own dates."""
    df = vol.select("symbol", "date", F.col("close").alias("vix"))
    m = full(F.avg, "vix", n)
    s = full(F.stddev_samp, "vix", n)
    return df.select("date", "vix", ((F.col("vix") - m) / (s + F.lit(EPS))).alias("vix_zscore"))


def market_context(bench_feats: DataFrame, vol_feats: DataFrame) -> DataFrame:
    """Benchmark rows left-joined to the volatility row of the same date."""
    return bench_feats.join(vol_feats, "date", "left").select("date", *CONTEXT_COLUMNS)


def with_context(rows: DataFrame, context: DataFrame) -> DataFrame:
    """Exact-date left join of per-symbol rows to the context.

    The context holds one row per benchmark date inside a bounded window of
    years, so its size is bounded by the calendar and it is broadcast.
    """
    return rows.join(F.broadcast(context), "date", "left")


def feature_list(has_benchmark: bool, has_volatility: bool) -> list[str]:
    feats = list(OWN_FEATURES)
    if has_benchmark:
        feats += BENCHMARK_FEATURES
        if has_volatility:
            feats += VOLATILITY_FEATURES
    return feats


def forward_labels(complete: DataFrame) -> DataFrame:
    """Clipped forward returns and up labels, offsets counted in surviving rows."""
    df = complete
    for spec in HORIZONS.values():
        ahead = lead("close", spec["rows"])
        ret = F.try_divide(ahead - F.col("close"), F.col("close"))
        lo, hi = spec["clip"]
        clipped = F.when(ret.isNotNull(), F.least(F.greatest(ret, F.lit(lo)), F.lit(hi)))
        df = df.withColumn(spec["ret"], clipped).withColumn(
            spec["up"], F.when(clipped.isNotNull(), (clipped > 0).cast("int")))
    return df


def training_rows(labelled: DataFrame, features) -> DataFrame:
    """One row per (symbol, horizon, date) with a label; 1Y only above 200 labelled rows."""
    targets = F.array(*[
        F.struct(F.lit(horizon).alias("horizon"), F.col(spec["ret"]).alias("target_return"),
                 F.col(spec["up"]).alias("target_up")) for horizon, spec in HORIZONS.items()])
    out = labelled.select("symbol", "date", *features, F.inline(
        F.filter(targets, lambda t: t["target_return"].isNotNull())))
    w_all = Window.partitionBy("symbol", "horizon")
    w = w_all.orderBy("date")
    out = out.withColumn("_n", F.count(F.lit(1)).over(w_all))
    out = out.where((F.col("horizon") == "30D") | (F.col("_n") > MIN_1Y_ROWS))
    return (out.withColumn("row_index", (F.row_number().over(w) - 1).cast("int"))
            .withColumn("n_features", F.lit(len(features)).cast("int")).drop("_n"))


def walk_forward_splits(training: DataFrame, embargo: int = 0) -> DataFrame:
    """Expanding-window folds per (symbol, horizon) from its row count.

    ``embargo`` ends each training range that many rows before its test range.
    """
    counts = training.groupBy("symbol", "horizon").agg(F.count(F.lit(1)).cast("int").alias("n"))
    k = F.when(F.col("horizon") == "30D", F.lit(HORIZONS["30D"]["folds"])).otherwise(
        F.lit(HORIZONS["1Y"]["folds"]))
    f = F.floor(F.col("n") / (k + 1)).cast("int")
    multi = counts.withColumn("_k", k).withColumn("_f", f)
    many = multi.where(F.col("_f") >= MIN_FOLD).select(
        "symbol", "horizon", "n", "_f", F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("fold"))
    many = many.select("symbol", "horizon", F.col("fold").cast("int"), F.col("n").alias("n_rows"),
                       F.greatest(F.col("fold") * F.col("_f") - F.lit(embargo), F.lit(0))
                       .cast("int").alias("train_end"),
                       (F.col("fold") * F.col("_f")).cast("int").alias("test_start"),
                       ((F.col("fold") + 1) * F.col("_f")).cast("int").alias("test_end"))
    cut = F.floor(F.col("n") * F.lit(SINGLE_SPLIT)).cast("int")
    one = multi.where(F.col("_f") < MIN_FOLD).select(
        "symbol", "horizon", F.lit(0).alias("fold"), F.col("n").alias("n_rows"),
        F.greatest(cut - F.lit(embargo), F.lit(0)).cast("int").alias("train_end"),
        cut.alias("test_start"), F.col("n").alias("test_end"))
    return many.unionByName(one)


__all__ = ["benchmark_features", "volatility_zscore", "market_context", "with_context",
           "feature_list", "forward_labels", "training_rows", "walk_forward_splits",
           "indicator_table", "INDICATOR_COLUMNS", "OWN_FEATURES"]
