"""Maintenance jobs: ingest landed data into maintained tables, and write result documents.

Ingest jobs read with the declared schema, set unusable rows aside in a
quarantine table, and merge new rows into the maintained table so that a
revised row replaces the older one. Document jobs write one JSON document
per key with an ``error`` field. Both return the report's rows; where no
folder is given, they write to a fresh one below the checkpoint folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.headlines import scored_feed
from ..session import run_path, settled
from ..sources import bars as src
from ..sources import profiles as prof
from ..sources import sinks
from ..sources import ticks as tick_src
from ..sources.daily import DailyTable
from ..sources.statements import unpivot_statements
from ..tables import SCHEMAS, Tables
from . import feeds, forecast, quotes
from .prices import AS_OF


def _places(spark: SparkSession, table: str | None, quarantine: str | None) -> tuple[str, str]:
    return (table or run_path(spark, "tables"), quarantine or run_path(spark, "quarantine"))


def _run_id(*parts) -> str:
    return hashlib.sha1("|".join(map(str, parts)).encode()).hexdigest()[:16]


def ingest_daily_bars_job(spark: SparkSession, root: str, table: str | None = None,
                          quarantine: str | None = None) -> DataFrame:
    """Merge landed daily bars into the clean bar table; set null or NaN closes aside.

    Only the dates that ``root`` has bars of are written. Reports over a folder that holds the
    table as ``clean_bars`` read it instead of cleaning the landed bars again.
    """
    table, quarantine = _places(spark, table, quarantine)
    raw = Tables(spark, root).bars
    sinks.append_quarantine(src.unusable_close(raw), quarantine, _run_id("bars", root))
    return DailyTable(spark, table, src.DAILY_SCHEMA).merge(
        src.clean_daily_bars(raw), src.latest_fetches)


def ingest_intraday_bars_job(spark: SparkSession, root: str, table: str | None = None,
                             quarantine: str | None = None) -> DataFrame:
    """Write the clean minute bar table; set null or NaN closes aside."""
    table, quarantine = _places(spark, table, quarantine)
    raw = Tables(spark, root).intraday_bars
    sinks.append_quarantine(src.unusable_close(raw), quarantine, _run_id("intraday", root))
    clean = src.clean_intraday_bars(raw).select(*src.INTRADAY_COLUMNS)
    return sinks.replace_table(clean, table)


def ingest_ticks_job(spark: SparkSession, root: str, table: str | None = None,
                     quarantine: str | None = None) -> DataFrame:
    """Merge landed trade prints into the clean tick table (one row per seq)."""
    table, quarantine = _places(spark, table, quarantine)
    raw = Tables(spark, root).ticks
    sinks.append_quarantine(tick_src.invalid_ticks(raw), quarantine, _run_id("ticks", root))
    existing = sinks.read_if_exists(spark, table, SCHEMAS["ticks"])
    rows = raw if existing is None else existing.unionByName(raw)
    return sinks.replace_table(tick_src.clean_ticks(rows), table)


def current_profiles_job(spark: SparkSession, root: str, table: str | None = None,
                         quarantine: str | None = None) -> DataFrame:
    """Keep the current profile table: latest usable bag per symbol and kind."""
    table, quarantine = _places(spark, table, quarantine)
    raw = Tables(spark, root).profiles
    sinks.append_quarantine(prof.unusable(raw), quarantine, _run_id("profiles", root))
    existing = sinks.read_if_exists(spark, table, SCHEMAS["profiles"])
    rows = raw if existing is None else existing.unionByName(raw)
    current = prof.usable(rows).drop("bag")
    winner = F.max_by(F.struct("status", "body"), "fetched_at")
    latest = (current.groupBy("symbol", "kind").agg(F.max("fetched_at").alias("fetched_at"),
                                                   winner.alias("w"))
              .select("symbol", "kind", "fetched_at", "w.status", "w.body"))
    return sinks.replace_table(latest, table)


def profile_values_job(spark: SparkSession, root: str, table: str | None = None,
                       quarantine: str | None = None) -> DataFrame:
    """Refresh the current profile table and list the values of its bags."""
    return prof.read_profiles(current_profiles_job(spark, root, table, quarantine))


def long_statements_job(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write the long statement table from the latest fetch of every line."""
    return sinks.replace_table(unpivot_statements(Tables(spark, root).statements),
                               table or run_path(spark, "tables"))


# ------------------------------------------------------------- documents ----

def _publish(report: DataFrame, out: str | None, error: Column | None = None) -> DataFrame:
    """Write each row of ``report`` as a document, with its ``error`` if one is named."""
    rows = settled(report)
    sinks.write_documents(rows if error is None else rows.withColumn("error", error),
                          out or run_path(rows.sparkSession, "documents"))
    return rows


def quote_documents(spark: SparkSession, root: str, out: str | None = None, as_of=AS_OF
                    ) -> DataFrame:
    """One JSON quote per symbol; a symbol without any price carries an error."""
    return _publish(quotes.quote_snapshot(spark, root, as_of), out,
                    F.when(F.col("price").isNull(), "No price data"))


def fundamentals_documents(spark: SparkSession, root: str, out: str | None = None, as_of=AS_OF
                           ) -> DataFrame:
    """One JSON fundamentals document per symbol with a full profile."""
    missing = F.coalesce("fpe", "total_revenue", "book_value").isNull()
    return _publish(quotes.fundamentals_snapshot(spark, root, as_of), out,
                    F.when(missing, "No fundamentals"))


def overview_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The index board, one JSON document per symbol, those without data included."""
    return _publish(quotes.market_overview_board(spark, root), out)


def active_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The most active stocks, one JSON document per ticker."""
    return _publish(feeds.most_active_board(spark, root), out)


def news_documents(spark: SparkSession, root: str, out: str | None = None,
                   as_of=feeds.FEED_AS_OF) -> DataFrame:
    """One JSON document per query with its scored headlines; empty when all providers fail."""
    t = Tables(spark, root)
    feed = settled(scored_feed(t.news_payloads, t.lexicon, as_of))
    items = feed.groupBy("query").agg(F.sort_array(F.collect_list(F.struct(
        "rank", "provider", "title", "publisher", "link", "sentiment", "score"))).alias("news"))
    queries = t.news_payloads.select("query").distinct()
    doc = queries.join(items, "query", "left").select(
        "query", F.coalesce("news", F.array().cast(items.schema["news"].dataType)).alias("news"))
    sinks.write_documents(doc, out or run_path(spark, "documents"))
    return feed


def forecast_documents(spark: SparkSession, root: str, out: str, store: str, as_of=AS_OF
                       ) -> DataFrame:
    """Forecasts for every symbol, refreshed models first, as JSON documents."""
    return forecast.forecast_symbols(spark, root, as_of, store=store, out=out)
