"""Trade-print streams: clean tick ingest and one-minute bars.

The ingest stream is stateless: every micro-batch writes its valid rows and
its quarantined rows under its batch id, and readers collapse copies of a
seq. That keeps the result exact whatever the arrival order, and a replay
after a restart only rewrites the same batch folders.

The bar stream routes trades later than ``max_delay`` (arrival minus trade
time) to a late-trade table, drops redelivered seqs within the watermark,
and keeps minute bars in update mode, upserting each revised minute.
Because rows arrive in arrival order, a watermark of ``max_delay`` on trade
time never drops a trade that arrived within ``max_delay``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.intraday import FREQS, ohlcv_aggs
from ..sources.ticks import TICK_COLUMNS, clean_ticks, delay_seconds, invalid_ticks, valid_ticks
from ..tables import SCHEMAS
from . import logs

MINUTE_BAR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("bar_start", T.TimestampType()),
    T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()), T.StructField("trades", T.LongType()),
])
MINUTE_BAR_KEYS = ["symbol", "bar_start"]


def read_tick_stream(spark: SparkSession, folder: str, name: str = "ticks",
                     max_files: int | None = None) -> DataFrame:
    """Landed tick files of ``folder`` as a stream with the declared schema."""
    return logs.landed(spark, folder, name, SCHEMAS["ticks"], max_files)


def start_tick_ingest(stream: DataFrame, out: str, checkpoint: str, available_now=True):
    """Start the ingest stream: valid rows to ``out/clean``, bad ones to ``out/quarantine``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        logs.append_batch(valid_ticks(batch).select(*TICK_COLUMNS),
                          os.path.join(out, "clean"), batch_id)
        logs.append_batch(invalid_ticks(batch), os.path.join(out, "quarantine"), batch_id)

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="60 seconds")
    return w.start()


def read_ingested_ticks(spark: SparkSession, out: str) -> DataFrame:
    """The clean tick table: one row per seq over every batch written so far."""
    log = logs.read_log(spark, os.path.join(out, "clean"), SCHEMAS["ticks"])
    return clean_ticks(log.drop("batch"))


def minute_bar_stream(stream: DataFrame, max_delay_s: float, freq: str = "1m") -> DataFrame:
    on_time = valid_ticks(stream).where(delay_seconds() <= F.lit(max_delay_s))
    deduped = (on_time.withWatermark("ts", f"{int(max_delay_s)} seconds")
               .dropDuplicatesWithinWatermark(["seq"]))
    bars = deduped.groupBy("symbol", F.window("ts", FREQS[freq]).alias("w")).agg(*ohlcv_aggs())
    return bars.select("symbol", F.col("w.start").alias("bar_start"), "open", "high", "low",
                       "close", "volume", "trades")


def start_minute_bars(stream: DataFrame, out: str, checkpoint: str, max_delay_s: float = 600,
                      available_now: bool = True, freq: str = "1m"):
    """Start the bar stream and the late-trade stream over the same source.

    Bars of length ``freq`` are upserted to ``out/bars``; trades later than ``max_delay_s`` go to
    ``out/late``.
    """
    def write_bars(batch: DataFrame, batch_id: int) -> None:
        logs.upsert(batch, os.path.join(out, "bars"), batch_id)

    def write_late(batch: DataFrame, batch_id: int) -> None:
        logs.append_batch(batch, os.path.join(out, "late"), batch_id)

    late = valid_ticks(stream).where(delay_seconds() > F.lit(max_delay_s)).select(*TICK_COLUMNS)
    bars = minute_bar_stream(stream, max_delay_s, freq)

    def trig(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(
            processingTime="60 seconds")

    q_bars = trig(bars.writeStream.outputMode("update").foreachBatch(write_bars)
                  .option("checkpointLocation", os.path.join(checkpoint, "bars"))).start()
    q_late = trig(late.writeStream.foreachBatch(write_late)
                  .option("checkpointLocation", os.path.join(checkpoint, "late"))).start()
    return q_bars, q_late


def read_minute_bars(spark: SparkSession, out: str) -> DataFrame:
    return logs.read_current(spark, os.path.join(out, "bars"), MINUTE_BAR_SCHEMA,
                             MINUTE_BAR_KEYS)


def read_late_trades(spark: SparkSession, out: str) -> DataFrame:
    log = logs.read_log(spark, os.path.join(out, "late"), SCHEMAS["ticks"])
    return clean_ticks(log.drop("batch"))
