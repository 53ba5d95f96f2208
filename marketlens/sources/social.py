"""Forum listings and the vendor's mention summary, flattened to rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.jsonfn import parse_array, parse_object, vtype

POSTS_PER_LISTING = 25
SUMMARY_ROWS = 20


def _present(item: Column, path: str) -> Column:
    return F.try_variant_get(item, path, "variant").isNotNull()


def read_social_summary(payloads: DataFrame) -> DataFrame:
    """First 20 items of each usable summary reply: ticker, count, sentiment, score."""
    arr = (payloads.where((F.col("source") == "summary") & (F.col("status") == 200))
           .select("fetched_at", parse_array("body").alias("items"))
           .where(F.col("items").isNotNull()))
    items = arr.select("fetched_at", F.posexplode(F.slice("items", 1, SUMMARY_ROWS))
                       .alias("pos", "it"))
    it = F.col("it")
    count = F.when(_present(it, "$.no_of_comments"),
                   F.try_variant_get(it, "$.no_of_comments", "bigint")).otherwise(F.lit(0))
    sentiment = F.when(_present(it, "$.sentiment"),
                       F.try_variant_get(it, "$.sentiment", "string")).otherwise(F.lit("Neutral"))
    score = F.when(_present(it, "$.sentiment_score"),
                   F.try_variant_get(it, "$.sentiment_score", "double")).otherwise(F.lit(0.0))
    return items.select(
        "fetched_at", F.col("pos").cast("int").alias("pos"),
        F.coalesce(F.try_variant_get(it, "$.ticker", "string"), F.lit("")).alias("ticker"),
        count.cast("bigint").alias("count"), sentiment.alias("sentiment"),
        score.cast("double").alias("sentiment_score"))


def forum_children(payloads: DataFrame) -> DataFrame:
    """channel, fetched_at, children (array<variant>) of usable forum listings."""
    listing = (payloads.where((F.col("source") == "forum") & (F.col("status") == 200))
               .select("channel", "fetched_at",
                       F.element_at(parse_object("body"), F.lit("data")).alias("d")))
    kids = listing.select("channel", "fetched_at",
                          F.try_variant_get("d", "$.children", "variant").alias("c"))
    return (kids.where(vtype(F.col("c")).startswith("ARRAY"))
            .select("channel", "fetched_at",
                    F.try_variant_get("c", "$", "array<variant>").alias("children")))


def read_forum_posts(payloads: DataFrame) -> DataFrame:
    """First 25 posts of each usable listing: title, selftext and 'title selftext'."""
    kids = forum_children(payloads)
    posts = kids.select("channel", "fetched_at",
                        F.posexplode(F.slice("children", 1, POSTS_PER_LISTING)).alias("pos", "p"))
    p = F.col("p")
    title = F.when(_present(p, "$.data.title"),
                   F.try_variant_get(p, "$.data.title", "string")).otherwise(F.lit(""))
    selftext = F.coalesce(F.try_variant_get(p, "$.data.selftext", "string"), F.lit(""))
    df = posts.select("channel", "fetched_at", F.col("pos").cast("int").alias("pos"),
                      title.alias("title"), selftext.alias("selftext"))
    return df.withColumn("text", F.concat(F.coalesce("title", F.lit("")), F.lit(" "),
                                          F.col("selftext")))
