"""Daily and intraday price bars: cleaning, exchange dates, trailing scans.

Raw daily bars arrive once per provider fetch: the same (symbol, trading day)
can appear many times, revised by later fetches. Cleaning keeps one bar per
symbol and exchange-local date, picking the latest fetch. The dedup is a plain
``groupBy`` with ``max_by``, so repeated fetches are combined map-side before
the shuffle, however many fetches a hot symbol gets.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timefn import as_date, local_date, years_before, years_before_day

DAILY_COLUMNS = ["symbol", "date", "tz", "open", "high", "low", "close", "volume", "fetched_at"]
DAILY_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("date", T.DateType()),
     T.StructField("tz", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close")]
    + [T.StructField("volume", T.LongType()), T.StructField("fetched_at", T.TimestampType())])
INTRADAY_COLUMNS = ["symbol", "freq", "ts", "local_date", "tz", "open", "high", "low",
                    "close", "volume"]


def normalize_symbol(c="symbol"):
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def of_symbols(raw: DataFrame, members: DataFrame) -> DataFrame:
    """Raw bars of the symbols in ``members``, kept before any cleaning shuffles them."""
    wanted = members.select(F.col("symbol").alias("_wanted"))
    return raw.join(wanted, normalize_symbol(raw["symbol"]) == F.col("_wanted"), "left_semi")


def usable_close(df: DataFrame) -> DataFrame:
    return df.where(F.col("close").isNotNull() & ~F.isnan("close"))


def unusable_close(df: DataFrame) -> DataFrame:
    return df.where(F.col("close").isNull() | F.isnan("close"))


def exchange_dates(raw: DataFrame) -> DataFrame:
    """Each distinct (symbol, ts, tz) with its exchange-local and UTC dates."""
    return (raw.select("symbol", "ts", "tz").distinct()
            .withColumn("local_date", local_date("ts", "tz"))
            .withColumn("utc_date", F.to_date("ts"))
            .withColumn("shifted", F.col("local_date") != F.col("utc_date")))


# Largest distance between an instant and its exchange-local calendar date
# (zones run from UTC-12 to UTC+14), plus a day of margin.
ZONE_MARGIN_DAYS = 2


def raw_window(raw: DataFrame, as_of=None, years: int | None = None) -> DataFrame:
    """Raw bars that can belong to local dates on or before ``as_of`` (and after
    as_of minus ``years``).

    The bounds are on the stored instant ``ts`` with a two-day margin for time
    zones, so they reach the Parquet scan as pushed filters and skip row groups,
    while every row of an in-window (symbol, date) is kept; the exact date
    filter is applied after cleaning.
    """
    if as_of is None:
        return raw
    day = as_date(as_of)
    upper = F.lit(str(day + _dt.timedelta(days=ZONE_MARGIN_DAYS))).cast("timestamp")
    df = raw.where(F.col("ts") < upper)
    if years is not None:
        start = years_before_day(day, years)
        lower = F.lit(str(start - _dt.timedelta(days=ZONE_MARGIN_DAYS))).cast("timestamp")
        df = df.where(F.col("ts") >= lower)
    return df


def daily_rows(raw: DataFrame) -> DataFrame:
    """Raw bars with a usable close, under their normalised symbol and exchange-local date."""
    return usable_close(raw).select(
        normalize_symbol().alias("symbol"), local_date("ts", "tz").alias("date"),
        "tz", "open", "high", "low", "close", "volume", "fetched_at")


def latest_fetches(rows: DataFrame) -> DataFrame:
    """One row per (symbol, date).

    The winner has the greatest fetched_at, then close, then volume; the
    remaining fields only break exact ties so the choice is deterministic.
    """
    order = F.struct("fetched_at", "close", "volume", "open", "high", "low", "tz")
    winner = F.max_by(F.struct("tz", "open", "high", "low", "close", "volume", "fetched_at"),
                      order)
    return (rows.groupBy("symbol", "date").agg(winner.alias("w"))
            .select("symbol", "date", "w.*"))


def clean_daily_bars(raw: DataFrame) -> DataFrame:
    """One clean bar per (symbol, exchange-local date); rows with a null or NaN close are left out."""
    return latest_fetches(daily_rows(raw))


def scan_bars(clean: DataFrame, symbols=None, period: str = "1y",
              as_of="2027-01-08") -> DataFrame:
    """Clean bars of chosen symbols over a trailing period ending at ``as_of``.

    ``Ny`` keeps dates after as_of minus N calendar years; ``Nd`` keeps each
    symbol's last N bars.
    """
    as_of = as_date(as_of)
    df = clean.where(F.col("date") <= F.lit(as_of))
    if symbols:
        wanted = sorted({s.strip().upper() for s in symbols})
        df = df.where(F.col("symbol").isin(wanted))
    unit, n = period[-1], int(period[:-1])
    if unit == "y":
        df = df.where(F.col("date") > years_before(as_of, n))
    elif unit == "d":
        w = Window.partitionBy("symbol").orderBy(F.col("date").desc())
        df = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
    else:
        raise ValueError(f"unknown period {period!r}")
    return df.select("symbol", "date", "open", "high", "low", "close", "volume")


def bars_window(clean: DataFrame, as_of="2027-01-08", years: int | None = None) -> DataFrame:
    """Clean bars on or before ``as_of``, optionally only the last ``years``."""
    as_of = as_date(as_of)
    df = clean.where(F.col("date") <= F.lit(as_of))
    if years is not None:
        df = df.where(F.col("date") > years_before(as_of, years))
    return df


def clean_intraday_bars(raw: DataFrame) -> DataFrame:
    """One clean minute bar per (symbol, freq, bar start).

    Rows with a null or NaN close are removed; among different rows sharing a
    key the greatest volume, then close, wins.
    """
    rows = usable_close(raw).select(
        normalize_symbol().alias("symbol"), "freq", "ts", "tz", "open", "high", "low",
        "close", "volume")
    order = F.struct("volume", "close", "open", "high", "low", "tz")
    winner = F.max_by(F.struct("tz", "open", "high", "low", "close", "volume"), order)
    return (rows.groupBy("symbol", "freq", "ts").agg(winner.alias("w"))
            .select("symbol", "freq", "ts", local_date("ts", "w.tz").alias("local_date"),
                    "w.tz", "w.open", "w.high", "w.low", "w.close", "w.volume"))


def last_session(clean_intraday: DataFrame, freq: str) -> DataFrame:
    """Clean minute bars of each symbol's last session (greatest local date) at ``freq``."""
    df = clean_intraday.where(F.col("freq") == freq)
    last = F.max("local_date").over(Window.partitionBy("symbol"))
    return df.withColumn("_last", last).where(F.col("local_date") == F.col("_last")).drop("_last")
