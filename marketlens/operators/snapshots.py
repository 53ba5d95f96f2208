"""Per-symbol snapshots of the latest bars: last two closes, change, fallbacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import pct_change, truthy
from ..sources.bars import bars_window


def latest_two_bars(clean: DataFrame, as_of="2027-01-08") -> DataFrame:
    """Last and previous close, last volume and bar count per symbol up to ``as_of``."""
    df = bars_window(clean, as_of)
    w = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    ranked = (df.select("symbol", "date", "close", "volume")
              .withColumn("_rn", F.row_number().over(w))
              .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("symbol"))))
    top = ranked.where(F.col("_rn") <= 2)
    first = F.col("_rn") == 1
    return top.groupBy("symbol").agg(
        F.max(F.when(first, F.col("date"))).alias("last_date"),
        F.max(F.when(first, F.col("close"))).alias("last_close"),
        F.max(F.when(F.col("_rn") == 2, F.col("close"))).alias("prev_close"),
        F.max(F.when(first, F.col("volume"))).alias("last_volume"),
        F.max("_n").cast("bigint").alias("n_bars"),
    )


def price_change(ltb: DataFrame) -> DataFrame:
    """Change and percent change of the last close against the previous one."""
    return (ltb.where(F.col("n_bars") >= 2)
            .select("symbol", "last_close", "prev_close",
                    (F.col("last_close") - F.col("prev_close")).alias("change"),
                    pct_change("last_close", "prev_close").alias("change_pct")))


__all__ = ["latest_two_bars", "price_change", "truthy"]
