import datetime as dt
import os

from pyspark.sql import functions as F

from marketlens.operators import intraday
from marketlens.operators.headlines import scored_feed
from marketlens.sources import ticks as tick_src
from marketlens.streaming import boards as live_boards
from marketlens.streaming import logs
from marketlens.streaming import news as live_news
from marketlens.streaming import ticks as live_ticks
from marketlens.tables import SCHEMAS, read_table


def _split_ticks(spark, sf_dir, dest, parts=3):
    """Copy the tick table into ``parts`` files in arrival order."""
    raw = read_table(spark, sf_dir, "ticks").withColumn("_i", F.monotonically_increasing_id())
    pdf = raw.toPandas().sort_values("_i").drop(columns="_i")
    os.makedirs(dest, exist_ok=True)
    size = len(pdf) // parts + 1
    for k in range(parts):
        chunk = spark.createDataFrame(pdf.iloc[k * size:(k + 1) * size], raw.drop("_i").schema)
        chunk.coalesce(1).write.parquet(os.path.join(dest, f"ticks_part{k}"))
    return pdf


def _batch_bars(spark, sf_dir, max_delay_s):
    clean = tick_src.clean_ticks(read_table(spark, sf_dir, "ticks"))
    on_time = clean.where(live_ticks.delay_seconds() <= max_delay_s)
    return intraday.resample_ticks(on_time, "1m").drop("freq")


def _rows(df):
    return sorted(tuple(r) for r in df.select(
        "symbol", "bar_start", "open", "high", "low", "close", "volume", "trades").collect())


def test_minute_bar_stream_equals_batch_across_restart(spark, sf001, tmp_dir):
    src = os.path.join(tmp_dir, "landing")
    _split_ticks(spark, sf001, src)
    out, ck = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ck")

    def run(max_files):
        stream = (spark.readStream.schema(read_table(spark, sf001, "ticks").schema)
                  .option("maxFilesPerTrigger", max_files).parquet(src + "/*"))
        for q in live_ticks.start_minute_bars(stream, out, ck, 600):
            q.awaitTermination()

    run(1)
    first = _rows(live_ticks.read_minute_bars(spark, out))
    run(1)  # restart from the checkpoint with nothing new: no change
    again = _rows(live_ticks.read_minute_bars(spark, out))
    want = _rows(_batch_bars(spark, sf001, 600))
    assert first == again == want
    late = live_ticks.read_late_trades(spark, out)
    clean = tick_src.clean_ticks(read_table(spark, sf001, "ticks"))
    assert late.count() == clean.where(live_ticks.delay_seconds() > 600).count()


def test_tick_ingest_stream_equals_batch(spark, sf001, tmp_dir):
    src = os.path.join(tmp_dir, "landing")
    _split_ticks(spark, sf001, src, parts=2)
    out, ck = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ck")
    stream = (spark.readStream.schema(read_table(spark, sf001, "ticks").schema)
              .option("maxFilesPerTrigger", 1).parquet(src + "/*"))
    live_ticks.start_tick_ingest(stream, out, ck).awaitTermination()
    got = live_ticks.read_ingested_ticks(spark, out)
    want = tick_src.clean_ticks(read_table(spark, sf001, "ticks"))
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_top_news_stream_equals_batch_feed(spark, sf001):
    import datetime as dt
    from marketlens.operators.headlines import scored_feed
    from marketlens.plans import live
    got = live.stream_top_news(spark, sf001)
    t = read_table(spark, sf001, "news_payloads")
    newest = t.agg(F.max("fetched_at")).first()[0]
    want = scored_feed(t, read_table(spark, sf001, "lexicon"),
                       newest + dt.timedelta(microseconds=1)).where(F.col("query") == "SPY")
    cols = ["rank", "provider", "title", "publisher", "link", "sentiment", "score"]
    assert sorted(map(tuple, got.select(*cols).collect())) == \
        sorted(map(tuple, want.select(*cols).collect()))


def test_flight_stream_keeps_newest_usable_snapshot(spark, sf001):
    from marketlens.operators.flights import flight_positions
    from marketlens.plans import live
    from marketlens.sources.feeds import read_flight_states
    got = live.stream_flights(spark, sf001)
    states = read_flight_states(read_table(spark, sf001, "flight_payloads"))
    newest = states.agg(F.max("fetched_at")).first()[0]
    want = flight_positions(states.where(F.col("fetched_at") == newest))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns)
                                                           .collect()))


def test_price_board_stream_equals_batch_board(spark, sf001):
    from marketlens.plans import live
    from marketlens.sources import profiles as prof
    from marketlens.streaming import boards as live_boards
    got = live.stream_price_board(spark, sf001)
    bars = _batch_bars(spark, sf001, 600)
    fast = prof.wide_bags(read_table(spark, sf001, "profiles")).select(
        "symbol", prof.first_num(["previousClose", "previous_close"], "fast").alias("fprev"))
    want = live_boards.price_board(bars, fast, read_table(spark, sf001, "universes"))

    def rows(df):
        return sorted((r["board"], r["symbol"], r["price"], r["change"], r["change_pct"],
                       tuple(r["sparkline"] or ()), r["status"], r["error"])
                      for r in df.collect())

    assert rows(got) == rows(want)
    assert {r["board"] for r in got.collect()} == {"indices", "commodities_fx"}


def _board_rows(df):
    return sorted((r["board"], r["symbol"], r["price"], r["change"], r["change_pct"],
                   tuple(r["sparkline"] or ()), r["status"], r["error"]) for r in df.collect())


def test_price_board_keeps_its_state_across_restarts(spark, sf0001, tmp_dir):
    raw = read_table(spark, sf0001, "ticks")
    # Made up: a hundredth of the trades arrives first, so that earlier minutes are revised.
    parts = [raw.where("seq % 100 = 7"), raw.where("seq % 100 < 7"), raw.where("seq % 100 >= 5")]
    fast = spark.createDataFrame([], "symbol string, fprev double")
    universes = read_table(spark, sf0001, "universes")
    out, landing = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "in")
    for number, part in enumerate(parts):  # one stream after the other, from one checkpoint
        part.coalesce(1).write.parquet(f"{landing}/ticks.parquet{number}")
        live_boards.start_price_board(live_ticks.read_tick_stream(spark, landing), fast, universes, out,
                                      os.path.join(tmp_dir, "state")).awaitTermination()
    want = live_boards.price_board(_batch_bars(spark, sf0001, 600), fast, universes)
    got = live_boards.read_price_board(spark, out)
    assert _board_rows(got) == _board_rows(want)
    assert any(r["sparkline"] for r in got.collect())
    lines = spark.read.parquet(f"{out}/lines/content/batch={2:012d}")
    assert lines.count() == lines.select("symbol").distinct().count() <= universes.count()


def test_top_news_keeps_one_reply_per_provider(spark, sf0001, tmp_dir):
    replies = read_table(spark, sf0001, "news_payloads")
    lexicon, out = read_table(spark, sf0001, "lexicon"), os.path.join(tmp_dir, "out")
    for number in range(3):
        part = replies.where(F.pmod(F.xxhash64("fetched_at"), F.lit(3)) == number)
        part.coalesce(1).write.parquet(f"{tmp_dir}/in/news_payloads.parquet{number}")
        stream = logs.landed(spark, f"{tmp_dir}/in", "news_payloads", SCHEMAS["news_payloads"])
        live_news.start_top_news(stream, lexicon, out, os.path.join(tmp_dir, "state")).awaitTermination()
    newest = replies.where("query = 'SPY'").agg(F.max("fetched_at")).first()[0] + dt.timedelta(microseconds=1)
    want = scored_feed(replies.where("query = 'SPY'"), lexicon, newest).drop("query")
    assert sorted(map(str, live_news.read_top_news(spark, out).collect())) == sorted(
        map(str, want.select(*live_news.TOP_NEWS_SCHEMA.names).collect()))
    assert spark.read.parquet(f"{out}/replies/content/batch={2:012d}").count() <= 3
