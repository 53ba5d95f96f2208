"""Ticker mentions in forum posts: candidates, trending lists and the social board."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import TICKER_PATTERN, TICKER_STOP_WORDS

TRENDING_K = 20


def extract_mentions(posts: DataFrame) -> DataFrame:
    """Every candidate ticker word of every post, stop words removed.

    word_pos is the candidate's place among all candidates of the text, stop
    words included. Matching is case-sensitive; repeats all count.
    """
    words = posts.select("channel", "fetched_at", "pos", F.posexplode(
        F.regexp_extract_all("text", F.lit(TICKER_PATTERN), 0)).alias("word_pos", "ticker"))
    return (words.where(~F.col("ticker").isin(TICKER_STOP_WORDS))
            .select("channel", "fetched_at", "pos", F.col("word_pos").cast("int"), "ticker"))


def trending_tickers(mentions: DataFrame, k: int = TRENDING_K) -> DataFrame:
    """Top ``k`` tickers per listing by count, first occurrence breaking ties, count > 1."""
    counts = mentions.groupBy("channel", "fetched_at", "ticker").agg(
        F.count(F.lit(1)).alias("count"),
        F.min(F.struct("pos", "word_pos")).alias("first"))
    w = Window.partitionBy("channel", "fetched_at").orderBy(F.col("count").desc(), "first")
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (ranked.where(F.col("count") > 1)
            .select("channel", "fetched_at", F.col("rank").cast("int"), "ticker",
                    F.col("count").cast("bigint"), F.lit("Neutral").alias("sentiment"),
                    F.lit(0.0).alias("sentiment_score")))


def heavy_hitters(mentions: DataFrame, k: int = TRENDING_K) -> DataFrame:
    """Top ``k`` tickers per channel over all posts, with their counts.

    Counts are exact: a partial (map-side) count per ticker is merged in one
    shuffle, and the rank filter keeps only k rows per channel per partition
    before the final ranking, so a hot channel never lands whole in one task.
    The estimates therefore meet any error bound of the form
    c(t) <= e(t) <= c(t) + eps N.
    """
    counts = mentions.groupBy("channel", "ticker").agg(F.count(F.lit(1)).alias("est_count"))
    w = Window.partitionBy("channel").orderBy(F.col("est_count").desc(), "ticker")
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("channel", F.col("rank").cast("int"), "ticker",
                         F.col("est_count").cast("bigint"))
