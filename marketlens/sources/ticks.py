"""Trade prints: validation and one row per trade.

``seq`` identifies a trade; redelivered copies collapse to one row. The
dedup is a ``groupBy('seq')`` with ``min_by``, so copies are dropped map-side
and a hot symbol never concentrates in one task (the key is the trade).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .bars import normalize_symbol

TICK_COLUMNS = ["seq", "symbol", "ts", "price", "size", "recv_ts"]


def valid_tick() -> Column:
    """Price present, not NaN and above 0; size present and not negative (0 allowed)."""
    p, s = F.col("price"), F.col("size")
    return p.isNotNull() & ~F.isnan(p) & (p > 0) & s.isNotNull() & (s >= 0)


def valid_ticks(raw: DataFrame) -> DataFrame:
    return raw.where(valid_tick()).withColumn("symbol", normalize_symbol())


def invalid_ticks(raw: DataFrame) -> DataFrame:
    """Rows with a bad price or size, set aside."""
    return raw.where(~F.coalesce(valid_tick(), F.lit(False)))


def clean_ticks(raw: DataFrame) -> DataFrame:
    """One valid row per seq: the earliest recv_ts wins, then the lowest price."""
    rows = valid_ticks(raw)
    order = F.struct("recv_ts", "price", "size", "ts", "symbol")
    winner = F.min_by(F.struct("symbol", "ts", "price", "size", "recv_ts"), order)
    return rows.groupBy("seq").agg(winner.alias("w")).select("seq", "w.*")


def delay_seconds() -> Column:
    """How long after the trade its print arrived."""
    return (F.unix_micros("recv_ts") - F.unix_micros("ts")) / F.lit(1e6)
