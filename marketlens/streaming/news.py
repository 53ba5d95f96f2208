"""Top-news stream: keep the scored general-market feed current as replies land."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.joins import latest_per_key
from ..operators.headlines import GENERAL_QUERY, scored_feed
from ..tables import SCHEMAS
from . import logs

TOP_NEWS_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()), T.StructField("provider", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("publisher", T.StringType()),
    T.StructField("link", T.StringType()), T.StructField("sentiment", T.StringType()),
    T.StructField("score", T.DoubleType()),
])
REPLIES = SCHEMAS["news_payloads"]


def start_top_news(stream: DataFrame, lexicon: DataFrame, out: str, checkpoint: str,
                   available_now: bool = True):
    """Keep the latest general-market reply of each provider, and republish the feed they give.

    A batch reads its own replies and the few that the batch before it kept.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, kept = batch.sparkSession, os.path.join(out, "replies")
        replies = logs.before(spark, kept, REPLIES, batch_id).unionByName(
            batch.where(F.col("query") == GENERAL_QUERY).select(*REPLIES.names))
        logs.publish(latest_per_key(replies, ["provider", "query"], "fetched_at"), kept, batch_id)
        latest = logs.read_published(spark, kept, REPLIES)
        newest = latest.agg(F.max("fetched_at").alias("t")).first()["t"]
        if newest is not None:
            feed = scored_feed(latest, lexicon, newest + _dt.timedelta(microseconds=1))
            logs.publish(feed.drop("query"), os.path.join(out, "feed"), batch_id)

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="60 seconds")
    return w.start()


def read_top_news(spark: SparkSession, out: str) -> DataFrame:
    return logs.read_published(spark, os.path.join(out, "feed"), TOP_NEWS_SCHEMA)
