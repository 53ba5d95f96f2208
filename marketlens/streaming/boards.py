"""Live tables rebuilt from streams: price board, top news and flight positions."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.numeric import pct_change, r2, rd
from ..functions.timefn import ts_lit
from ..operators.boards import universe_members
from ..operators.intraday import session_status
from ..operators.flights import flight_positions
from ..sources.feeds import flight_snapshots, read_flight_states
from ..sources.ticks import delay_seconds, valid_ticks
from . import logs

PRICE_BOARDS = ["indices", "commodities_fx"]
SPARK_POINTS = 50

PRICE_BOARD_SCHEMA = T.StructType([
    T.StructField("board", T.StringType()), T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()), T.StructField("change", T.DoubleType()),
    T.StructField("change_pct", T.DoubleType()),
    T.StructField("sparkline", T.ArrayType(T.DoubleType())),
    T.StructField("status", T.StringType()), T.StructField("error", T.StringType()),
])


def price_board(bars: DataFrame, fast_prev: DataFrame, universes: DataFrame) -> DataFrame:
    """Index and commodity-FX boards from minute bars (symbol, bar_start, close).

    ``fast_prev`` holds symbol and fprev (the fast profile's previous close).
    """
    w_rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("bar_start").desc()))
    recent = bars.withColumn("_rn", w_rank).where(F.col("_rn") <= SPARK_POINTS)
    spark_rows = recent.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct("bar_start", "close"))).alias("_p"))
    stats = bars.groupBy("symbol").agg(
        F.max_by("close", "bar_start").alias("last"), F.min_by("close", "bar_start").alias("first"),
        F.max("bar_start").alias("last_start"))
    lines = stats.join(spark_rows, "symbol").select(
        "symbol", "first", "last", "last_start", F.col("_p.close").alias("closes"))
    return board_of(lines, fast_prev, universes)


def board_members(universes: DataFrame) -> DataFrame:
    """``board`` and ``symbol`` of everything on the price boards."""
    return reduce(DataFrame.unionByName, [
        universe_members(universes, name).select(F.lit(name).alias("board"), "symbol")
        for name in PRICE_BOARDS])


def board_of(lines: DataFrame, fast_prev: DataFrame, universes: DataFrame) -> DataFrame:
    """The boards from one line per symbol: first, last and latest minute closes."""
    df = (board_members(universes).join(lines, "symbol", "left").join(fast_prev, "symbol", "left"))
    prev = F.coalesce("fprev", "first")
    fx = F.col("symbol").contains("=X")
    change = F.col("last") - prev
    has = F.col("last").isNotNull()
    return df.select(
        "board", "symbol",
        F.when(has, F.when(fx, rd("last", 4)).otherwise(r2("last"))).alias("price"),
        F.when(has, F.when(fx, rd(change, 4)).otherwise(r2(change))).alias("change"),
        F.when(has, r2(pct_change(F.col("last"), prev))).alias("change_pct"),
        F.when(has, F.transform("closes", r2)).alias("sparkline"),
        F.when(has, session_status(F.col("last_start"))).alias("status"),
        F.when(~has, F.lit("No data")).alias("error"))


LINES = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("first", T.DoubleType()),
    T.StructField("last", T.DoubleType()), T.StructField("last_start", T.TimestampType()),
    T.StructField("closes", T.ArrayType(T.DoubleType())),
])
MINUTE = 60_000_000  # microseconds


def keep_closes(key: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge new trades into a symbol's state: its first minute close and the latest ones.

    A minute's close is its last trade by time and ``seq``, so a late trade revises it, and a copy
    of a trade changes nothing. Minutes older than the latest ones can't come back into view.
    """
    first, latest = json.loads(state.get[0]) if state.exists else (None, [])
    minutes = {minute: tuple(mark) for minute, *mark in latest}
    for frame in frames:
        frame = frame.assign(minute=frame["at"] // MINUTE)
        frame = frame.sort_values(["at", "seq", "came", "price"], ascending=[True, True, False, False])
        for row in frame.drop_duplicates("minute", keep="last").itertuples():
            mark = (int(row.at), int(row.seq), -int(row.came), -float(row.price))
            minute = int(row.minute)
            minutes[minute] = max(mark, minutes.get(minute, mark))
            if first is None or minute < first[0] or (minute == first[0] and mark > tuple(first[1:])):
                first = [minute, *mark]
        minutes = dict(sorted(minutes.items())[-SPARK_POINTS:])
    state.update((json.dumps([first, [[minute, *mark] for minute, mark in minutes.items()]]),))
    closes = [-mark[-1] for mark in minutes.values()]
    yield pd.DataFrame({"symbol": [key[0]], "first": [-first[-1]], "last": closes[-1:],
                        "last_start": [max(minutes) * MINUTE], "closes": [closes]})


def start_price_board(stream: DataFrame, fast_prev: DataFrame, universes: DataFrame, out: str,
                      checkpoint: str, max_delay_s: float = 600, available_now: bool = True):
    """Keep the price boards current from the trade stream.

    Each symbol's closes are state in Spark's state store; a batch reads and writes those of its
    own symbols only. Trades later than ``max_delay_s`` do not count. Every batch republishes the
    boards, which have one line per listed symbol.
    """
    listed = F.broadcast(board_members(universes).select("symbol").distinct())  # watch lists
    trades = valid_ticks(stream).where(delay_seconds() <= F.lit(max_delay_s)).join(
        listed, "symbol", "left_semi").select(
        "symbol", F.unix_micros("ts").alias("at"), "seq", F.unix_micros("recv_ts").alias("came"), "price")
    changed = trades.groupBy("symbol").applyInPandasWithState(
        keep_closes, "symbol string, first double, last double, last_start long, closes array<double>",
        "closes string", "update", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, kept = batch.sparkSession, os.path.join(out, "lines")
        new = batch.withColumn("last_start", F.timestamp_micros("last_start"))
        old = logs.before(spark, kept, LINES, batch_id).join(new.select("symbol"), "symbol", "left_anti")
        logs.publish(old.unionByName(new), kept, batch_id)
        logs.publish(board_of(logs.read_published(spark, kept, LINES), fast_prev, universes), out, batch_id)

    w = changed.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="60 seconds")
    return w.start()


def read_price_board(spark: SparkSession, out: str) -> DataFrame:
    return logs.read_published(spark, out, PRICE_BOARD_SCHEMA)


# --------------------------------------------------------------- flights ----

FLIGHT_SCHEMA = T.StructType([
    T.StructField("fetched_at", T.TimestampType()), T.StructField("pos", T.IntegerType()),
    T.StructField("callsign", T.StringType()), T.StructField("origin", T.StringType()),
    T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()),
    T.StructField("altitude_ft", T.LongType()), T.StructField("speed_kt", T.LongType()),
    T.StructField("heading", T.DoubleType()),
])
SNAPSHOT_SCHEMA = T.StructType([T.StructField("fetched_at", T.TimestampType())])


def start_flights(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Keep positions equal to the newest usable snapshot seen so far.

    State is one snapshot: its time sits in ``out/current``. A batch whose
    newest usable snapshot is not newer leaves the positions untouched.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        states = read_flight_states(batch)
        newest = flight_snapshots(batch).agg(F.max("fetched_at").alias("t")).first()["t"]
        if newest is None:
            return
        current = logs.read_published(spark, os.path.join(out, "current"), SNAPSHOT_SCHEMA)
        row = current.agg(F.max("fetched_at").alias("t")).first()
        if row["t"] is not None and row["t"] >= newest:
            return
        positions = flight_positions(states.where(F.col("fetched_at") == ts_lit(newest)))
        logs.publish(positions, os.path.join(out, "positions"), batch_id)
        logs.publish(spark.createDataFrame([(newest,)], SNAPSHOT_SCHEMA),
                     os.path.join(out, "current"), batch_id)

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="90 seconds")
    return w.start()


def read_flights(spark: SparkSession, out: str) -> DataFrame:
    return logs.read_published(spark, os.path.join(out, "positions"), FLIGHT_SCHEMA)
