"""Bars from trade prints and the market-session clock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bar lengths and the window duration each maps to (aligned to UTC).
FREQS = {"1m": "1 minute", "5m": "5 minutes", "1d": "1 day"}

# The session clock runs at a fixed UTC-4 all year, no holidays:
# open from 09:30 up to but excluding 16:00, Monday to Friday.
SESSION_OFFSET_HOURS = 4
OPEN_MINUTE, CLOSE_MINUTE = 9 * 60 + 30, 16 * 60


def bar_start(ts: Column, freq: str) -> Column:
    return F.window(ts, FREQS[freq]).start


def ohlcv_aggs() -> list[Column]:
    """OHLCV of trades; first and last by (ts, seq), zero sizes count as 0."""
    order = F.struct("ts", "seq")
    return [F.min_by("price", order).alias("open"), F.max("price").alias("high"),
            F.min("price").alias("low"), F.max_by("price", order).alias("close"),
            F.sum("size").cast("bigint").alias("volume"),
            F.count(F.lit(1)).cast("bigint").alias("trades")]


def resample_ticks(clean: DataFrame, freq: str = "1m") -> DataFrame:
    """OHLCV bars per (symbol, bar start) from clean ticks; late trades go to their ts bucket.

    Partial aggregation runs before the shuffle, so a symbol with a large
    share of all prints sends one partial row per bucket per partition.
    """
    bars = clean.groupBy("symbol", bar_start(F.col("ts"), freq).alias("bar_start")).agg(
        *ohlcv_aggs())
    return bars.select("symbol", F.lit(freq).alias("freq"), "bar_start", "open", "high", "low",
                       "close", "volume", "trades")


def session_status(ts: str | Column, tz: str | None = None) -> Column:
    """'MKT OPEN' or 'MKT CLOSED' by the fixed-offset session clock.

    The fixed UTC-4 clock (UTC weekday) is an hour off in winter; pass a zone
    such as 'America/New_York' to use exchange wall time instead.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    if tz is not None:
        wall = F.from_utc_timestamp(t, tz)
        weekday = F.weekday(wall)
        minute = F.hour(wall) * 60 + F.minute(wall)
    else:
        weekday = F.weekday(t)  # Monday = 0, UTC
        minute = F.pmod(F.hour(t) - F.lit(SESSION_OFFSET_HOURS), F.lit(24)) * 60 + F.minute(t)
    is_open = (weekday < 5) & (minute >= OPEN_MINUTE) & (minute < CLOSE_MINUTE)
    return F.when(is_open, F.lit("MKT OPEN")).otherwise(F.lit("MKT CLOSED"))


def market_session_status(clean: DataFrame, tz: str | None = None) -> DataFrame:
    return clean.select("seq", "symbol", "ts", session_status("ts", tz).alias("status"))
