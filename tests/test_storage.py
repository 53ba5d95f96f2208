"""Landed and stored tables: both layouts, first runs, read errors, snapshots without rows."""

import datetime as dt
import os

import pytest

from marketlens.operators import fundamentals
from marketlens.plans import live
from marketlens.session import exists
from marketlens.sources import sinks, statements
from marketlens.streaming import boards, logs
from marketlens.tables import SCHEMAS


@pytest.fixture(scope="module")
def folders(spark, sf0001, tmp_path_factory):
    """The live tables stored as folders of several part files."""
    root = str(tmp_path_factory.mktemp("landed"))
    for name in os.listdir(sf0001):
        path = os.path.join(sf0001, name)
        if name.startswith(("ticks", "news", "flight", "profiles", "universes", "lexicon")):
            spark.read.parquet(path).repartition(3).write.parquet(os.path.join(root, name))
    return root


@pytest.mark.parametrize("job", ["stream_ingest_ticks", "stream_minute_bars", "stream_price_board",
                                 "stream_top_news", "stream_flights"])
def test_streams_read_files_and_folders_alike(spark, sf0001, folders, job):
    one, parts = (getattr(live, job)(spark, root) for root in (sf0001, folders))
    rows = sorted(map(str, one.collect()))
    assert rows and rows == sorted(map(str, parts.collect()))


def test_flights_clear_when_the_newest_snapshot_has_no_aircraft(spark, tmp_dir):
    # Made-up replies: one aircraft, then an empty sky.
    state = '[["a1","X1 ","DE",0,0,-100.0,40.0,1000.0,false,100.0,90.0,0]]'
    rows = [(dt.datetime(2027, 1, 8, 12, minute), 200, f'{{"time":0,"states":{states}}}')
            for minute, states in ((0, state), (2, "[]"))]
    found = []
    for number, row in enumerate(rows):
        spark.createDataFrame([row], SCHEMAS["flight_payloads"]).write.mode("append").parquet(
            f"{tmp_dir}/in/flight_payloads.parquet")
        stream = logs.landed(spark, f"{tmp_dir}/in", "flight_payloads", SCHEMAS["flight_payloads"])
        boards.start_flights(stream, f"{tmp_dir}/out", f"{tmp_dir}/state").awaitTermination()
        found.append(boards.read_flights(spark, f"{tmp_dir}/out").count())
    assert found == [1, 0]


def test_missing_table_is_told_from_a_broken_one(spark, tmp_dir):
    path = f"file://{tmp_dir}/table"
    assert not exists(spark, path) and sinks.read_if_exists(spark, path, "a long") is None
    os.makedirs(f"{tmp_dir}/table")
    with open(f"{tmp_dir}/table/part-0.parquet", "w", encoding="utf-8") as file:
        file.write("deliberately not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet|read"):
        sinks.read_if_exists(spark, path, "a long").collect()


def test_first_label_counts_even_when_its_cells_are_empty(spark):
    at, end = dt.datetime(2027, 1, 1), [dt.date(2026, 12, 31)]
    rows = [("S", "income", "Total Revenue", at, end, [float("nan")]),
            ("S", "income", "Revenue", at, end, [7.0]), ("T", "income", "Revenue", at, end, [8.0])]
    lines = statements.unpivot_statements(
        spark.createDataFrame(rows, SCHEMAS["statements"]), empty_cells=True)
    found = fundamentals.statement_fallbacks(lines)
    assert {r.symbol: r.s_rev for r in found.collect()} == {"S": None, "T": 8.0}
