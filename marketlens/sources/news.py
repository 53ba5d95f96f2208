"""News search replies from three providers, flattened to one row per item.

Each reader keeps only replies with status 200 whose body has the provider's
shape; anything else (rate limits, timeouts, truncated JSON) is skipped
without failing the job. Text is kept exactly as the provider sent it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.jsonfn import parse_array, parse_object, vtype

ITEM_COLUMNS = ["query", "fetched_at", "pos", "title", "publisher", "link", "published_at"]


def _replies(payloads: DataFrame, provider: str) -> DataFrame:
    return (payloads.where((F.col("provider") == provider) & (F.col("status") == 200))
            .select("query", "fetched_at", "body").distinct())


def _s(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def _iso_ts(s: Column) -> Column:
    return s.try_cast("timestamp")


def _epoch_ts(v: Column, path: str) -> Column:
    secs = F.try_variant_get(v, path, "double")
    return F.when(secs.isNotNull(), F.timestamp_micros((secs * F.lit(1e6)).cast("bigint")))


def read_newsapi(payloads: DataFrame) -> DataFrame:
    """`{"articles": [...]}` replies: title, publisher (source.name or 'News'), link, time."""
    obj = _replies(payloads, "newsapi").select(
        "query", "fetched_at", F.element_at(parse_object("body"), F.lit("articles")).alias("a"))
    arr = obj.where(vtype(F.col("a")).startswith("ARRAY")).select(
        "query", "fetched_at", F.try_variant_get("a", "$", "array<variant>").alias("items"))
    items = arr.select("query", "fetched_at", F.posexplode("items").alias("pos", "it"))
    it = F.col("it")
    return items.select(
        "query", "fetched_at", F.col("pos").cast("int").alias("pos"),
        _s(it, "$.title").alias("title"),
        F.coalesce(_s(it, "$.source.name"), F.lit("News")).alias("publisher"),
        F.coalesce(_s(it, "$.url"), F.lit("#")).alias("link"),
        _iso_ts(_s(it, "$.publishedAt")).alias("published_at"))


def read_finnhub(payloads: DataFrame) -> DataFrame:
    """Bare-array replies: headline, source (or 'Finnhub'), url, epoch datetime."""
    arr = _replies(payloads, "finnhub").select("query", "fetched_at",
                                               parse_array("body").alias("items"))
    arr = arr.where(F.col("items").isNotNull() & F.forall(
        "items", lambda x: vtype(x).startswith("OBJECT")))
    items = arr.select("query", "fetched_at", F.posexplode("items").alias("pos", "it"))
    it = F.col("it")
    return items.select(
        "query", "fetched_at", F.col("pos").cast("int").alias("pos"),
        _s(it, "$.headline").alias("title"),
        F.coalesce(_s(it, "$.source"), F.lit("Finnhub")).alias("publisher"),
        F.coalesce(_s(it, "$.url"), F.lit("#")).alias("link"),
        _epoch_ts(it, "$.datetime").alias("published_at"))


def read_yahoo(payloads: DataFrame) -> DataFrame:
    """Quote-site replies whose items are nested under ``content`` or flat."""
    arr = _replies(payloads, "yahoo").select("query", "fetched_at",
                                             parse_array("body").alias("items"))
    items = arr.where(F.col("items").isNotNull()).select(
        "query", "fetched_at", F.posexplode("items").alias("pos", "it"))
    content = F.try_variant_get("it", "$.content", "variant")
    rec = F.when(vtype(content).startswith("OBJECT"), content).otherwise(F.col("it"))
    items = items.withColumn("r", rec)
    r = F.col("r")
    return items.select(
        "query", "fetched_at", F.col("pos").cast("int").alias("pos"),
        _s(r, "$.title").alias("title"),
        F.coalesce(_s(r, "$.provider.displayName"), _s(r, "$.publisher"), F.lit("News"))
        .alias("publisher"),
        F.coalesce(_s(r, "$.clickThroughUrl.url"), _s(r, "$.canonicalUrl.url"),
                   _s(r, "$.link"), F.lit("#")).alias("link"),
        F.coalesce(_iso_ts(_s(r, "$.pubDate")), _epoch_ts(r, "$.providerPublishTime"))
        .alias("published_at"))


READERS = {"newsapi": read_newsapi, "finnhub": read_finnhub, "yahoo": read_yahoo}
# Failover order of the news providers, most preferred first.
PROVIDER_ORDER = ["newsapi", "finnhub", "yahoo"]


def all_items(payloads: DataFrame) -> DataFrame:
    """Items of every provider, tagged with the provider name."""
    out = None
    for name in PROVIDER_ORDER:
        df = READERS[name](payloads).withColumn("provider", F.lit(name))
        out = df if out is None else out.unionByName(df)
    return out.select("provider", *ITEM_COLUMNS)
