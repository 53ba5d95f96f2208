import datetime as dt
import os

import pytest

from marketlens.plans import feeds, jobs, live, prices, quotes
from marketlens.tables import SCHEMAS, read_table


def test_daily_bar_merge_is_idempotent(spark, sf0001, tmp_dir):
    table, quarantine = os.path.join(tmp_dir, "clean"), os.path.join(tmp_dir, "quarantine")
    first = sorted(map(tuple, jobs.ingest_daily_bars_job(spark, sf0001, table, quarantine)
                       .collect()))
    again = sorted(map(tuple, jobs.ingest_daily_bars_job(spark, sf0001, table, quarantine)
                       .collect()))
    direct = sorted(map(tuple, prices.ingest_daily_bars(spark, sf0001).collect()))
    assert first == again == direct
    raw = read_table(spark, sf0001, "bars")
    assert spark.read.parquet(quarantine).count() == raw.where(
        "close IS NULL OR isnan(close)").count()


def test_current_profiles_and_documents(spark, sf0001, tmp_dir):
    table = os.path.join(tmp_dir, "profiles")
    cur = jobs.current_profiles_job(spark, sf0001, table, os.path.join(tmp_dir, "q"))
    assert cur.groupBy("symbol", "kind").count().where("count > 1").count() == 0
    feed = jobs.news_documents(spark, sf0001, os.path.join(tmp_dir, "news"))
    queries = read_table(spark, sf0001, "news_payloads").select("query").distinct().count()
    assert feed.count() == feeds.news_feed(spark, sf0001).count()
    back = spark.read.json(os.path.join(tmp_dir, "news"))
    assert back.count() == queries
    q = jobs.quote_documents(spark, sf0001, os.path.join(tmp_dir, "quotes"))
    assert q.count() == quotes.quote_snapshot(spark, sf0001).count()


@pytest.mark.parametrize("job, report", [
    (jobs.ingest_daily_bars_job, prices.ingest_daily_bars),
    (jobs.ingest_intraday_bars_job, quotes.ingest_intraday_bars),
    (jobs.ingest_ticks_job, live.ingest_ticks), (jobs.profile_values_job, quotes.read_profiles),
    (jobs.long_statements_job, quotes.unpivot_statements),
    (jobs.quote_documents, quotes.quote_snapshot),
    (jobs.fundamentals_documents, quotes.fundamentals_snapshot),
    (jobs.overview_documents, quotes.market_overview_board),
    (jobs.active_documents, feeds.most_active_board), (jobs.news_documents, feeds.news_feed)])
def test_jobs_return_what_their_reports_do(spark, sf0001, job, report):
    got, want = job(spark, sf0001), report(spark, sf0001)
    assert got.dtypes == want.dtypes
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_a_revised_bar_replaces_the_older_one(spark, tmp_dir):
    # Made-up bars: the second landing revises one day and has another without a close.
    day, fetched = dt.datetime(2027, 1, 7, 5), dt.datetime(2027, 1, 8)
    landings = [[("A", day, "America/New_York", 1.0, 1.0, 1.0, 1.0, 5, fetched)],
                [("a ", day, "America/New_York", 2.0, 2.0, 2.0, 2.0, 6, fetched + dt.timedelta(1)),
                 ("B", day, "America/New_York", 2.0, 2.0, 2.0, None, 6, fetched)]]
    for number, rows in enumerate(landings):
        root = f"{tmp_dir}/{number}"
        spark.createDataFrame(rows, SCHEMAS["bars"]).write.parquet(f"{root}/bars.parquet")
        clean = jobs.ingest_daily_bars_job(spark, root, f"{tmp_dir}/clean", f"{tmp_dir}/aside")
    assert [(r.symbol, r.close, r.volume) for r in clean.collect()] == [("A", 2.0, 6)]
    assert [r.symbol for r in spark.read.parquet(f"{tmp_dir}/aside").collect()] == ["B"]
