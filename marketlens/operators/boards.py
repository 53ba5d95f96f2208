"""Market boards and screeners: most active, penny stocks, index and FX boards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import r2, r4, truthy
from ..sources.bars import normalize_symbol


def universe_members(universes: DataFrame, name: str) -> DataFrame:
    """Members of one watch list: symbol (trimmed, upper-cased), pos, display_name."""
    return (universes.where(F.col("universe") == name)
            .select(normalize_symbol().alias("symbol"), "pos", "display_name")
            .dropDuplicates(["symbol"]))


def select_universe(clean: DataFrame, universes: DataFrame, name: str = "active") -> DataFrame:
    """Daily bars of one watch list's members, with list position and display name."""
    members = universe_members(universes, name)
    return (clean.join(members, "symbol")
            .select("symbol", "date", "pos",
                    F.coalesce("display_name", "symbol").alias("display_name"),
                    "close", "volume"))


def rank_top(df: DataFrame, k: int, order) -> DataFrame:
    """The first ``k`` rows by ``order`` with 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so no
    single task ever sees more than k rows per partition.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w))


def most_active_from_bars(ltb: DataFrame, members: DataFrame, k: int = 50) -> DataFrame:
    """Watch-list stocks with two bars and truthy closes and volume, top ``k`` by volume."""
    cands = (ltb.join(members, "symbol")
             .where((F.col("n_bars") >= 2) & truthy("last_close") & truthy("prev_close")
                    & truthy("last_volume")))
    change = F.col("last_close") - F.col("prev_close")
    rows = cands.select(
        F.col("symbol").alias("ticker"), "pos",
        r2("last_close").alias("price"), r2(change).alias("change"),
        r2(change / F.col("prev_close") * F.lit(100.0)).alias("change_pct"),
        F.col("last_volume").alias("volume"))
    ranked = rank_top(rows, k, [F.col("volume").desc(), F.col("pos").asc()])
    return ranked.select(F.col("rank").cast("int"), "ticker", "price", "change", "change_pct",
                         "volume")


def penny_screen(ltb: DataFrame, members: DataFrame, max_price: float = 15.0,
                 k: int = 40) -> DataFrame:
    """Watch-list stocks at or under ``max_price``, top ``k`` by last-day volume."""
    cands = (ltb.join(members, "symbol")
             .where((F.col("n_bars") >= 2) & truthy("last_close") & truthy("prev_close")
                    & (F.col("last_close") <= F.lit(max_price))))
    change = F.col("last_close") - F.col("prev_close")
    rows = cands.select(
        F.col("symbol").alias("ticker"), "pos",
        r4("last_close").alias("price"), r4(change).alias("change"),
        r2(change / F.col("prev_close") * F.lit(100.0)).alias("change_pct"),
        F.coalesce(F.col("last_volume"), F.lit(0)).cast("bigint").alias("volume"))
    ranked = rank_top(rows, k, [F.col("volume").desc(), F.col("pos").asc()])
    return ranked.select(F.col("rank").cast("int"), "ticker", "price", "change", "change_pct",
                         "volume")
