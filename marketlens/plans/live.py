"""Trade-print jobs and the streaming jobs, run to completion over a table folder.

Stream jobs read the landed files as a stream with an ``availableNow``
trigger, write below a fresh folder under the session's checkpoint folder,
and return the resulting table, which equals its batch twin.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators import intraday
from ..session import prepare, run_path
from ..sources import profiles as prof
from ..sources.ticks import clean_ticks
from ..streaming import boards as live_boards
from ..streaming import logs
from ..streaming import news as live_news
from ..streaming import ticks as live_ticks
from ..tables import SCHEMAS, Tables


def ingest_ticks(spark: SparkSession, root: str) -> DataFrame:
    """One valid row per trade, redeliveries collapsed."""
    return clean_ticks(Tables(spark, root).ticks)


def resample_ticks(spark: SparkSession, root: str, freq: str = "1m") -> DataFrame:
    return intraday.resample_ticks(ingest_ticks(spark, root), freq)


def market_session_status(spark: SparkSession, root: str) -> DataFrame:
    return intraday.market_session_status(ingest_ticks(spark, root))


def stream_ingest_ticks(spark: SparkSession, root: str) -> DataFrame:
    """The tick ingest run as a stream; returns the clean tick table it wrote."""
    prepare(spark)
    base = run_path(spark, "ingest_ticks")
    q = live_ticks.start_tick_ingest(live_ticks.read_tick_stream(spark, root),
                                     os.path.join(base, "out"), os.path.join(base, "checkpoint"))
    q.awaitTermination()
    return live_ticks.read_ingested_ticks(spark, os.path.join(base, "out"))


def stream_minute_bars(spark: SparkSession, root: str, max_delay_s: float = 600,
                       freq: str = "1m") -> DataFrame:
    """Bars of length ``freq`` kept by the trade stream, late trades left out."""
    prepare(spark)
    base = run_path(spark, "minute_bars")
    out = os.path.join(base, "out")
    qs = live_ticks.start_minute_bars(live_ticks.read_tick_stream(spark, root), out,
                                      os.path.join(base, "checkpoint"), max_delay_s, freq=freq)
    for q in qs:
        q.awaitTermination()
    return live_ticks.read_minute_bars(spark, out)


def stream_minute_bars_5m(spark: SparkSession, root: str, max_delay_s: float = 600) -> DataFrame:
    """Five-minute bars kept by the trade stream, under the same lateness rule."""
    return stream_minute_bars(spark, root, max_delay_s, "5m")


def stream_price_board(spark: SparkSession, root: str, max_delay_s: float = 600) -> DataFrame:
    """Index and commodity-FX boards kept by the trade stream, from closes held per symbol."""
    prepare(spark)
    t = Tables(spark, root)
    fast = prof.wide_bags(t.profiles).select(
        "symbol", prof.first_num(["previousClose", "previous_close"], "fast").alias("fprev"))
    base = run_path(spark, "price_board")
    out = os.path.join(base, "out")
    live_boards.start_price_board(
        live_ticks.read_tick_stream(spark, root), fast, t.universes, out,
        os.path.join(base, "checkpoint"), max_delay_s).awaitTermination()
    return live_boards.read_price_board(spark, out)


def stream_top_news(spark: SparkSession, root: str) -> DataFrame:
    """The scored top-news feed kept current by the reply stream."""
    prepare(spark)
    base = run_path(spark, "top_news")
    stream = logs.landed(spark, root, "news_payloads", SCHEMAS["news_payloads"])
    q = live_news.start_top_news(stream, Tables(spark, root).lexicon, os.path.join(base, "out"),
                                 os.path.join(base, "checkpoint"))
    q.awaitTermination()
    return live_news.read_top_news(spark, os.path.join(base, "out"))


def stream_flights(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft positions of the newest usable snapshot seen by the stream."""
    prepare(spark)
    base = run_path(spark, "flights")
    stream = logs.landed(spark, root, "flight_payloads", SCHEMAS["flight_payloads"])
    q = live_boards.start_flights(stream, os.path.join(base, "out"),
                                  os.path.join(base, "checkpoint"))
    q.awaitTermination()
    return live_boards.read_flights(spark, os.path.join(base, "out")).select(
        "fetched_at", "pos", "callsign", "origin", "lat", "lon", "altitude_ft", "speed_kt",
        "heading")


__all__ = ["ingest_ticks", "resample_ticks", "market_session_status", "stream_ingest_ticks",
           "stream_minute_bars", "stream_minute_bars_5m", "stream_price_board", "stream_top_news", "stream_flights"]
