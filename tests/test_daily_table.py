"""The maintained table of daily bars: what a merge writes, what a stopped one leaves, who reads it."""

import contextlib
import datetime as dt
import io
import os

import pytest

from marketlens.plans import jobs, prices, quotes
from marketlens.sources import daily
from marketlens.sources.bars import DAILY_SCHEMA, latest_fetches
from marketlens.sources.daily import DailyTable


def bar(symbol, day, close, fetched=1):
    return (symbol, day, "America/New_York", close, close, close, close, 5, dt.datetime(2027, 1, fetched))


DAYS = [dt.date(2026, 12, 30), dt.date(2026, 12, 31), dt.date(2027, 1, 4)]


@pytest.fixture
def table(spark, tmp_dir):
    table = DailyTable(spark, os.path.join(tmp_dir, "bars"), DAILY_SCHEMA)
    table.merge(spark.createDataFrame([bar(s, d, 1.0) for s in "ABC" for d in DAYS], DAILY_SCHEMA), latest_fetches)
    return table


def closes(rows):
    return {(r.symbol, r.date): r.close for r in rows.collect()}


def test_a_merge_writes_only_the_dates_it_touches(spark, table):
    before = {r.date: r.run for r in table.manifest().collect()}
    new = [bar("A", DAYS[1], 2.0, 2), bar("B", DAYS[1], 3.0, 1), bar("D", DAYS[1], 4.0)]
    merged = closes(table.merge(spark.createDataFrame(new, DAILY_SCHEMA), latest_fetches))
    after = {r.date: r.run for r in table.manifest().collect()}
    assert [d for d in DAYS if after[d] != before[d]] == [DAYS[1]]
    written = spark.read.parquet(os.path.join(table.path, "data", f"run={after[DAYS[1]]}"))
    assert {r.date for r in written.collect()} == {DAYS[1]} and written.count() == 4
    assert merged == {(s, d): 1.0 for s in "ABC" for d in DAYS} | {
        ("A", DAYS[1]): 2.0, ("B", DAYS[1]): 3.0, ("D", DAYS[1]): 4.0}
    assert closes(table.read(DAYS[2], DAYS[2])) == {(s, DAYS[2]): 1.0 for s in "ABC"}
    assert closes(table.merge(spark.createDataFrame([], DAILY_SCHEMA), latest_fetches)) == merged


def test_a_stopped_merge_leaves_the_table_as_it_was(spark, table, monkeypatch):
    before = closes(table.read())
    new = spark.createDataFrame([bar("A", DAYS[0], 9.0, 3)], DAILY_SCHEMA)
    with monkeypatch.context() as broken, pytest.raises(Exception, match="(?i)type|schema|parse"):
        broken.setattr(daily, "COMMITS", "not a schema")  # ends the merge before its last file
        broken.setattr(DailyTable, "_commit", lambda self, found=table._commit(): found)
        table.merge(new, latest_fetches)
    assert closes(table.read()) == before
    assert closes(table.merge(new, latest_fetches))["A", DAYS[0]] == 9.0


@pytest.fixture(scope="module")
def maintained(spark, sf0001, tmp_path_factory):
    """The landed tables, linked into a folder that has the maintained table beside them."""
    root = str(tmp_path_factory.mktemp("maintained"))
    for name in os.listdir(sf0001):
        os.symlink(os.path.realpath(os.path.join(sf0001, name)), os.path.join(root, name))
    jobs.ingest_daily_bars_job(spark, root, os.path.join(root, "clean_bars"))
    return root


@pytest.mark.parametrize("report", [
    prices.ingest_daily_bars, prices.scan_bars, prices.most_active_from_bars, prices.rsi,
    prices.active_technical_snapshot, prices.backfill_gaps, quotes.quote_snapshot, quotes.recent_candles])
def test_reports_on_the_maintained_table_are_the_same(spark, sf0001, maintained, report):
    want, got = report(spark, sf0001), report(spark, maintained)
    assert got.dtypes == want.dtypes
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_filters_reach_the_maintained_table(spark, maintained):
    some = prices.scan_bars(spark, maintained, ["spy ", "^VIX"], "1y")
    assert {r.symbol for r in some.select("symbol").distinct().collect()} == {"SPY", "^VIX"}
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        some.explain("formatted")
    scan = next(p for p in plan.getvalue().split("\n\n") if "clean_bars/data" in p)
    partitions, pushed = (next(line for line in scan.splitlines() if line.startswith(name))
                          for name in ("PartitionFilters", "PushedFilters"))
    assert "month" in partitions and "run" in partitions
    assert "In(symbol, [SPY,^VIX])" in pushed and "date" in pushed
