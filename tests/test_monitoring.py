"""Set-aside rows, the published dashboard, table versions and the model refresh."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators import forecast as fc
from marketlens.plans import dashboard, forecast, live
from marketlens.sources import models, sinks
from marketlens.sources.models import ModelStore
from marketlens.tables import SCHEMAS


def _landed(spark, root, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")


def test_a_failing_panel_does_not_stop_the_others(spark, tmp_dir):
    def good(session, root):
        return session.createDataFrame([("B", 2, 1.5), ("A", 1, None)],
                                       "symbol string, rank int, price double")

    def broken(session, root):
        return session.range(3).select(F.raise_error(F.lit("no such feed")).alias("symbol"),
                                       F.col("id").alias("rank"))

    def empty(session, root):
        return good(session, root).limit(0)

    panels = {n: (f, "symbol", ["rank"]) for n, f in
              (("bad", broken), ("none", empty), ("good", good))}
    rows = dashboard.publish_dashboard(spark, "", f"{tmp_dir}/out", panels).collect()
    assert [(r.panel, r.pos, r.label, r.price) for r in rows] == [
        ("good", 1, "A", None), ("good", 2, "B", 1.5)]
    pages = {}
    for name in panels:
        lines = [line for f in os.listdir(f"{tmp_dir}/out/{name}") if f.endswith(".json")
                 for line in open(f"{tmp_dir}/out/{name}/{f}", encoding="utf-8")]
        pages[name], = map(json.loads, lines)
    assert "no such feed" in pages["bad"]["error"] and pages["none"]["error"] is None
    assert [len(pages[n]["rows"]) for n in ("bad", "none", "good")] == [0, 0, 2]


def test_a_stopped_write_leaves_the_stored_table(spark, tmp_dir):
    path = f"{tmp_dir}/table"
    spark.range(3).write.parquet(path)
    broken = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(
        F.raise_error(F.lit("stopped")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        sinks.replace_table(broken, path)
    stored = sinks.read_if_exists(spark, path, spark.range(1).schema)
    assert stored.count() == 3
    assert sinks.replace_table(stored.union(spark.range(7, 8)), path).count() == 4


def test_five_minute_bars_add_up_minute_bars(spark, sf0001):
    minutes = live.stream_minute_bars(spark, sf0001).groupBy(
        "symbol", F.window("bar_start", "5 minutes").start.alias("bar_start")).agg(
        F.max("high"), F.min("low"), F.sum("volume"), F.sum("trades"))
    five = live.stream_minute_bars_5m(spark, sf0001).select(
        "symbol", "bar_start", "high", "low", "volume", "trades")
    assert sorted(map(tuple, minutes.collect())) == sorted(map(tuple, five.collect()))


def test_second_refresh_trains_nothing(spark, sf0001, tmp_dir):
    first, second = (
        {(r.symbol, r.horizon): r for r in forecast.refresh_models(
            spark, sf0001, store=f"{tmp_dir}/models").collect()}
        for _ in range(2))
    assert {r.action for r in first.values()} == {"reused", "trained"}
    assert {r.action for r in second.values()} == {"reused"}
    assert {k: r.version for k, r in first.items()} == {k: r.version for k, r in second.items()}
    trained = sum(r.action == "trained" for r in first.values())
    assert ModelStore(spark, f"{tmp_dir}/models").index().count() == 2 * trained


def _training(spark, symbols):
    rows = [(s, "30D", i, float(i % 7), (i % 5) / 100, i % 2) for s in symbols for i in range(60)]
    return spark.createDataFrame(rows, "symbol string, horizon string, row_index int, f double, "
                                       "target_return double, target_up int")


SMALL = {"n_trees": 5, "depth": 2, "learning_rate": 0.1, "subsample": 1.0, "seed": 1}


def test_one_failing_symbol_does_not_stop_the_others(spark, tmp_dir):
    # Made up: the middle symbol's feature is a text that is no number.
    rows = _training(spark, "ABC").withColumn("f", F.when(F.col("symbol") == "B", "none").otherwise(
        F.col("f").cast("string")))
    store = ModelStore(spark, f"{tmp_dir}/models")
    fitted = fc.fit_models(rows, ["f"], ("return", "direction"), final=SMALL)
    stored = store.append(fc.next_versions(fitted, None, dt.datetime(2027, 1, 8)))
    failed, = stored.where("kind = 'failed'").collect()
    assert (failed.symbol, failed.n_rows) == ("B", 60)
    assert "none" in failed.error
    assert {(r.symbol, r.kind) for r in store.newest().collect()} == {
        (s, kind) for s in "AC" for kind in ("return", "direction")}


def test_newest_models_read_their_own_runs_only(spark, tmp_dir, monkeypatch):
    store = ModelStore(spark, f"{tmp_dir}/models")
    for day, symbols in ((7, "AB"), (8, "A"), (9, "A")):
        fitted = fc.fit_models(_training(spark, symbols), ["f"], ("return", "direction"), final=SMALL)
        if day == 9:  # stopped after the models, before the index
            monkeypatch.setattr(models, "INDEX", None)
            with pytest.raises(AttributeError):
                store.append(fitted.withColumns({"version": F.lit(3), "trained_at": F.current_timestamp()})
                             .select(*fc.STORE_SCHEMA.names))
            monkeypatch.undo()
        else:
            store.append(fc.next_versions(fitted, store.index(), dt.datetime(2027, 1, day)))
    found = {(r.symbol, r.kind): (r.version, r.trained_at.day, r.n_trees) for r in store.newest().collect()}
    assert found == {("A", "return"): (2, 8, 5), ("A", "direction"): (2, 8, 5),
                     ("B", "return"): (1, 7, 5), ("B", "direction"): (1, 7, 5)}
