"""Trading sessions for which a symbol has no usable daily bar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def symbol_zones(clean: DataFrame) -> DataFrame:
    """Each symbol's exchange zone: that of its latest clean bar."""
    return clean.groupBy("symbol").agg(F.max_by("tz", "date").alias("zone"))


def bar_gaps(clean: DataFrame) -> DataFrame:
    """One row per longest run of missed sessions: its first and last session and their number.

    The sessions of a zone are the dates on which any of its symbols has a bar, so weekends and
    holidays split no run. A symbol's gaps begin after its first bar; one that stopped trading
    has a gap up to the last session. Sessions are numbered, so a gap is a jump between
    neighbouring bars and no missing day is ever listed on its own.
    """
    held = clean.select("symbol", "date").join(symbol_zones(clean), "symbol")
    by_zone = Window.partitionBy("zone").orderBy("date")
    whole_zone = Window.partitionBy("zone")
    sessions = held.select("zone", "date").distinct().select(
        "zone", "date", F.row_number().over(by_zone).alias("n"),
        F.lag("date").over(by_zone).alias("before"), F.lead("date").over(by_zone).alias("after"),
        F.max("date").over(whole_zone).alias("last"),
        F.count("*").over(whole_zone).alias("n_last"))
    by_symbol = Window.partitionBy("symbol").orderBy("date")
    n_next = F.coalesce(F.lead("n").over(by_symbol), F.col("n_last") + 1)
    return (held.join(sessions, ["zone", "date"])
            .select("symbol", F.col("after").alias("gap_start"),
                    F.coalesce(F.lead("before").over(by_symbol), "last").alias("gap_end"),
                    (n_next - F.col("n") - 1).cast("bigint").alias("n_sessions"))
            .where("n_sessions > 0"))
