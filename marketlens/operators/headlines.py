"""Headline selection per provider and provider failover per query."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.joins import latest_per_key
from ..functions.timefn import as_timestamp
from ..sources.news import PROVIDER_ORDER, READERS
from .sentiment import label_sentiment, score_sentiment

# Headlines kept per provider and query.
HEADLINES_PER_PROVIDER = 10
# Company news (finnhub) looks back this many days from the as-of date.
COMPANY_NEWS_DAYS = 7
GENERAL_QUERY = "SPY"


def current_replies(payloads: DataFrame, as_of) -> DataFrame:
    """Latest reply per (provider, query) at or before ``as_of``, usable or not."""
    return latest_per_key(payloads, ["provider", "query"], "fetched_at", as_of)


def select_headlines(payloads: DataFrame, as_of, n: int = HEADLINES_PER_PROVIDER) -> DataFrame:
    """First ``n`` items of each provider's current reply, then the provider's title filter."""
    current = current_replies(payloads, as_of)
    as_of_date = as_timestamp(as_of).date()
    out = None
    for name in PROVIDER_ORDER:
        items = READERS[name](current.where(F.col("provider") == name))
        if name == "finnhub":
            d = F.to_date("published_at")
            recent = d.between(F.date_sub(F.lit(as_of_date), COMPANY_NEWS_DAYS), F.lit(as_of_date))
            items = items.where((F.col("query") == GENERAL_QUERY) | recent)
        w = Window.partitionBy("query").orderBy("pos")
        items = items.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= n)
        title = F.col("title")
        if name == "newsapi":
            items = items.where(title.isNotNull() & (title != "") & (title != "[Removed]"))
        elif name == "finnhub":
            items = items.where(title.isNotNull() & (title != ""))
        else:
            items = items.withColumn("title", F.coalesce(title, F.lit("")))
        items = items.withColumn("rank", F.row_number().over(w).cast("int")).withColumn(
            "provider", F.lit(name))
        sel = items.select("provider", "query", "rank", "title", "publisher", "link")
        out = sel if out is None else out.unionByName(sel)
    return out


def provider_failover(headlines: DataFrame) -> DataFrame:
    """Per query, all rows of the first provider (in failover order) that has any."""
    prio = F.lit(None).cast("int")
    for i, name in enumerate(PROVIDER_ORDER):
        prio = F.when(F.col("provider") == name, F.lit(i)).otherwise(prio)
    df = headlines.withColumn("_p", prio)
    best = df.withColumn("_best", F.min("_p").over(Window.partitionBy("query")))
    return (best.where(F.col("_p") == F.col("_best"))
            .select("query", "rank", "provider", "title", "publisher", "link"))


def scored_feed(payloads: DataFrame, lexicon: DataFrame, as_of) -> DataFrame:
    """The scored feed of every query from raw replies: failover, then sentiment."""
    chosen = provider_failover(select_headlines(payloads, as_of))
    scored = label_sentiment(score_sentiment(chosen, lexicon, ["query", "rank"]))
    return scored.select("query", "rank", "provider", "title", "publisher", "link",
                         F.col("label").alias("sentiment"), F.col("score_r2").alias("score"))
