"""Jobs over daily bars: clean bars, scans, snapshots and indicators."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefn import as_date, years_before_day
from ..operators import boards, indicators as ind
from ..operators.gaps import bar_gaps
from ..operators.snapshots import latest_two_bars as _ltb
from ..operators.snapshots import price_change as _price_change
from ..session import prepare
from ..sources import bars as src
from ..sources.daily import DailyTable
from ..tables import Tables

AS_OF = "2027-01-08"


def clean_bars(spark: SparkSession, root: str, as_of=None, years: int | None = None,
               members: DataFrame | None = None, symbols: list[str] | None = None) -> DataFrame:
    """Clean daily bars of a folder, from its maintained table ``clean_bars`` if it has one.

    With ``as_of`` (and ``years``) the scan is bounded first. On the maintained table, the bounds
    skip whole months, and ``symbols`` (upper-case) skip row groups. Otherwise the landed bars are
    cleaned: the bounds only drop raw rows that cannot fall in the window, so the clean bars inside
    it are exactly those of the whole table. ``members`` keeps only the symbols that it lists.
    """
    table = DailyTable(spark, os.path.join(root, "clean_bars"), src.DAILY_SCHEMA)
    if table.exists():
        prepare(spark)
        since = None if as_of is None or years is None else years_before_day(as_of, years)
        rows = table.read(since, as_of)
        if members is not None:
            rows = rows.join(members.select("symbol").distinct(), "symbol", "left_semi")
        return rows if symbols is None else rows.where(F.col("symbol").isin(symbols))
    raw = src.raw_window(Tables(spark, root).bars, as_of, years)
    if symbols is not None:
        raw = raw.where(src.normalize_symbol().isin(symbols))
    return src.clean_daily_bars(raw if members is None else src.of_symbols(raw, members))


def ingest_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """One clean bar per symbol and exchange-local date, latest fetch winning."""
    return clean_bars(spark, root).select(*src.DAILY_COLUMNS)


def exchange_dates(spark: SparkSession, root: str) -> DataFrame:
    return src.exchange_dates(Tables(spark, root).bars)


def scan_bars(spark: SparkSession, root: str, symbols=None, period: str = "1y",
              as_of=AS_OF) -> DataFrame:
    years = int(period[:-1]) if period.endswith("y") else None
    wanted = sorted({s.strip().upper() for s in symbols}) if symbols else None
    return src.scan_bars(clean_bars(spark, root, as_of, years, symbols=wanted), None, period, as_of)


def latest_two_bars(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return _ltb(clean_bars(spark, root, as_of), as_of)


def price_change(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return _price_change(latest_two_bars(spark, root, as_of))


def backfill_gaps(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Date ranges of daily bars to fetch again, per symbol."""
    return bar_gaps(src.bars_window(clean_bars(spark, root, as_of), as_of))


def select_universe(spark: SparkSession, root: str, universe: str = "active") -> DataFrame:
    t = Tables(spark, root)
    members = boards.universe_members(t.universes, universe)
    return boards.select_universe(clean_bars(spark, root, members=members), t.universes, universe)


def most_active_from_bars(spark: SparkSession, root: str, universe: str = "active",
                          as_of=AS_OF, k: int = 50) -> DataFrame:
    t = Tables(spark, root)
    members = boards.universe_members(t.universes, universe)
    return boards.most_active_from_bars(
        _ltb(clean_bars(spark, root, as_of, members=members), as_of), members, k)


def penny_screen(spark: SparkSession, root: str, as_of=AS_OF, max_price: float = 15.0,
                 k: int = 40) -> DataFrame:
    t = Tables(spark, root)
    members = boards.universe_members(t.universes, "penny")
    return boards.penny_screen(
        _ltb(clean_bars(spark, root, as_of, members=members), as_of), members, max_price, k)


def active_technical_snapshot(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """For the most active stocks: rank, price, change, RSI and distance from the 50-day mean.

    The ranked list (at most 50 tickers) is computed first and semi-joined to
    the bars, so the indicator windows only run over the listed symbols.
    """
    board = most_active_from_bars(spark, root, as_of=as_of)
    clean = clean_bars(spark, root, as_of).where(F.col("date") <= F.lit(as_date(as_of)))
    listed = F.broadcast(board.select(F.col("ticker").alias("symbol")))
    bars = clean.join(listed, "symbol", "left_semi").select("symbol", "date", "close")
    df = ind.add_trend_ratios(ind.add_sma(ind.add_rsi(bars), ns=(50, 200)))
    last = df.groupBy("symbol").agg(
        F.max_by(F.struct("rsi", "price_vs_sma50"), "date").alias("v"))
    return (board.join(last, board.ticker == last.symbol, "left")
            .select("rank", "ticker", "price", "change_pct", F.col("v.rsi").alias("rsi"),
                    F.col("v.price_vs_sma50").alias("price_vs_sma50")))


# ----------------------------------------------------------- indicators ----

def _bars(spark, root):
    return clean_bars(spark, root).select("symbol", "date", "open", "high", "low", "close",
                                          "volume")


def rsi(spark: SparkSession, root: str, n: int = 14) -> DataFrame:
    return ind.add_rsi(_bars(spark, root), n).select("symbol", "date", "rsi")


def stoch_rsi(spark: SparkSession, root: str, n: int = 14) -> DataFrame:
    df = ind.add_stoch_rsi(ind.add_rsi(_bars(spark, root), n), n)
    return df.select("symbol", "date", "stoch_rsi")


def ema(spark: SparkSession, root: str, span: int = 12) -> DataFrame:
    df = ind.add_ema(_bars(spark, root).select("symbol", "date", "close"), spans=(span,),
                     macd=None)
    return df.select("symbol", "date", F.lit(span).cast("int").alias("span"),
                     F.col(f"ema{span}").alias("ema"))


def macd(spark: SparkSession, root: str) -> DataFrame:
    df = ind.add_ema(_bars(spark, root).select("symbol", "date", "close"))
    return df.select("symbol", "date", "macd", "signal",
                     F.col("macd_hist").alias("histogram"))


def sma(spark: SparkSession, root: str) -> DataFrame:
    return ind.add_sma(_bars(spark, root)).select("symbol", "date", "sma20", "sma50", "sma200")


def trend_ratios(spark: SparkSession, root: str) -> DataFrame:
    df = ind.add_trend_ratios(ind.add_sma(_bars(spark, root), ns=(50, 200)))
    return df.select("symbol", "date", "price_vs_sma50", "price_vs_sma200", "sma50_vs_sma200")


def bollinger_bands(spark: SparkSession, root: str, n: int = 20, k: float = 2.0) -> DataFrame:
    df = ind.add_bollinger(_bars(spark, root), n, k)
    return df.select("symbol", "date", F.col("bb_upper").alias("upper"),
                     F.col("bb_lower").alias("lower"), F.col("bb_position").alias("position"))


def average_true_range(spark: SparkSession, root: str, n: int = 14) -> DataFrame:
    return ind.add_atr(_bars(spark, root), n).select("symbol", "date", "true_range", "atr",
                                                     "atr_pct")


def volume_ratio(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    df = ind.add_volume_ratio(_bars(spark, root), n, out="volume_ratio")
    return df.select("symbol", "date", "volume_ratio")


def momentum(spark: SparkSession, root: str) -> DataFrame:
    df = ind.add_momentum(_bars(spark, root), prefix="mom")
    return df.select("symbol", "date", F.col("mom5d").alias("mom5"),
                     F.col("mom20d").alias("mom20"))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return ind.add_calendar(_bars(spark, root)).select("symbol", "date", "month", "day_of_week")


def indicator_table(spark: SparkSession, root: str, as_of=AS_OF, years: int = 5) -> DataFrame:
    """All indicators on the last ``years`` of bars, complete rows only."""
    window = src.bars_window(clean_bars(spark, root, as_of, years), as_of, years)
    return ind.indicator_table(window)
