"""Jobs over raw provider replies: news, social buzz, movers, flights and radar."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.joins import latest_per_key
from ..functions.jsonfn import parse_array
from ..functions.timefn import as_timestamp, ts_lit
from ..operators import flights as fl, headlines as hl, mentions as mn, sentiment as st
from ..operators.boards import rank_top
from ..operators.headline_moves import headline_moves
from ..sources import feeds, news, social
from ..tables import Tables
from . import prices

# Replies are taken as of this instant unless told otherwise.
FEED_AS_OF = "2027-01-09T00:00:00"
HEADLINE_KEYS = ["provider", "query", "fetched_at", "pos"]


def read_newsapi_payloads(spark: SparkSession, root: str) -> DataFrame:
    return news.read_newsapi(Tables(spark, root).news_payloads)


def read_finnhub_payloads(spark: SparkSession, root: str) -> DataFrame:
    return news.read_finnhub(Tables(spark, root).news_payloads)


def read_yahoo_news_payloads(spark: SparkSession, root: str) -> DataFrame:
    return news.read_yahoo(Tables(spark, root).news_payloads)


def score_sentiment(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    items = news.all_items(t.news_payloads)
    scored = st.score_sentiment(items, t.lexicon, HEADLINE_KEYS)
    return scored.select(*HEADLINE_KEYS, "score")


def label_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return st.label_sentiment(score_sentiment(spark, root)).select(
        *HEADLINE_KEYS, "label", "score_r2")


def select_headlines(spark: SparkSession, root: str, as_of=FEED_AS_OF) -> DataFrame:
    return hl.select_headlines(Tables(spark, root).news_payloads, as_of)


def news_provider_failover(spark: SparkSession, root: str, as_of=FEED_AS_OF) -> DataFrame:
    return hl.provider_failover(select_headlines(spark, root, as_of))


def news_feed(spark: SparkSession, root: str, as_of=FEED_AS_OF) -> DataFrame:
    """Scored news per query; query 'SPY' is the general market (top news) feed."""
    t = Tables(spark, root)
    return hl.scored_feed(t.news_payloads, t.lexicon, as_of)


def overall_news_sentiment(spark: SparkSession, root: str, as_of=FEED_AS_OF) -> DataFrame:
    return st.overall_sentiment(news_feed(spark, root, as_of), "query")


def headline_returns(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's daily headline mood beside its next price move, over all landed news."""
    t = Tables(spark, root)
    return headline_moves(news.all_items(t.news_payloads), t.lexicon,
                          prices.clean_bars(spark, root))


# ------------------------------------------------------------- social ----

def read_social_summary(spark: SparkSession, root: str) -> DataFrame:
    return social.read_social_summary(Tables(spark, root).social_payloads)


def read_forum_posts(spark: SparkSession, root: str) -> DataFrame:
    return social.read_forum_posts(Tables(spark, root).social_payloads)


def extract_mentions(spark: SparkSession, root: str) -> DataFrame:
    return mn.extract_mentions(read_forum_posts(spark, root))


def trending_tickers(spark: SparkSession, root: str) -> DataFrame:
    return mn.trending_tickers(extract_mentions(spark, root))


def approx_trending_tickers(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return mn.heavy_hitters(extract_mentions(spark, root), k)


def _first_usable(candidates: DataFrame) -> DataFrame:
    """Rows of the lowest ``_p`` present; ``_p`` null marks a placeholder row."""
    best = candidates.agg(F.min("_p").alias("_best"))
    return (candidates.join(F.broadcast(best), F.col("_p") == F.col("_best"))
            .where(F.col("_row").isNotNull()).drop("_best", "_p", "_row"))


def social_mentions(spark: SparkSession, root: str, as_of=FEED_AS_OF,
                    mode: str = "mentions") -> DataFrame:
    """Vendor summary when its latest reply succeeded, else the forum's trending tickers."""
    payloads = Tables(spark, root).social_payloads.where(F.col("fetched_at") <= ts_lit(as_of))
    latest_summary = latest_per_key(payloads.where(F.col("source") == "summary"), ["source"])
    summary_ok = latest_summary.where(
        (F.col("status") == 200) & parse_array("body").isNotNull())
    rows = social.read_social_summary(summary_ok)
    marker = summary_ok.select(F.lit(0).alias("_p"), F.lit(None).cast("int").alias("_row"))
    summary = rows.select(
        F.lit(0).alias("_p"), F.lit(1).alias("_row"), (F.col("pos") + 1).cast("int").alias("rank"),
        "ticker", "count", "sentiment", "sentiment_score", F.lit("summary").alias("source"))
    forum = "wallstreetbets" if mode == "trades" else "stocks"
    listing = latest_per_key(
        payloads.where((F.col("source") == "forum") & (F.col("channel") == forum)),
        ["source", "channel"])
    trend = mn.trending_tickers(mn.extract_mentions(social.read_forum_posts(listing)))
    forum_rows = trend.select(
        F.lit(1).alias("_p"), F.lit(1).alias("_row"), "rank", "ticker", "count", "sentiment",
        "sentiment_score", F.lit("forum").alias("source"))
    cols = ["rank", "ticker", "count", "sentiment", "sentiment_score", "source"]
    for c, tp in [("rank", "int"), ("ticker", "string"), ("count", "bigint"),
                  ("sentiment", "string"), ("sentiment_score", "double"), ("source", "string")]:
        marker = marker.withColumn(c, F.lit(None).cast(tp))
    both = summary.unionByName(marker).unionByName(forum_rows)
    return _first_usable(both).select(*cols)


# ------------------------------------------------------------- movers ----

def read_movers(spark: SparkSession, root: str) -> DataFrame:
    return feeds.read_movers(Tables(spark, root).mover_payloads)


def most_active_vendor(spark: SparkSession, root: str, as_of=FEED_AS_OF) -> DataFrame:
    """The latest vendor reply's movers ranked by volume (unrounded)."""
    payloads = Tables(spark, root).mover_payloads.where(F.col("fetched_at") <= ts_lit(as_of))
    latest = payloads.orderBy(F.col("fetched_at").desc()).limit(1)
    rows = feeds.read_movers(latest)
    ranked = rank_top(rows, feeds.MOVERS_PER_REPLY, [F.col("volume").desc(), F.col("pos").asc()])
    return ranked.select(F.col("rank").cast("int"), "ticker", "price", "change", "change_pct",
                         "volume")


def most_active_board(spark: SparkSession, root: str, as_of=FEED_AS_OF) -> DataFrame:
    """Vendor list when its latest reply has rows, else the list computed from bars."""
    vendor = most_active_vendor(spark, root, as_of).select(
        F.lit(0).alias("_p"), F.lit(1).alias("_row"), "*", F.lit("vendor").alias("source"))
    bars_as_of = as_timestamp(as_of).date() - _dt.timedelta(days=1)
    computed = prices.most_active_from_bars(spark, root, "active", bars_as_of).select(
        F.lit(1).alias("_p"), F.lit(1).alias("_row"), "*", F.lit("bars").alias("source"))
    both = vendor.unionByName(computed)
    return _first_usable(both).select("rank", "ticker", "price", "change", "change_pct",
                                      "volume", "source")


def rank_board(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """First ``n`` rows of the active, penny and social boards, ranked from 1."""
    parts = {"active": most_active_board(spark, root), "penny": prices.penny_screen(spark, root),
             "social": social_mentions(spark, root)}
    out = None
    for board, df in parts.items():
        top = df.where(F.col("rank") <= n).select(
            F.lit(board).alias("board"), F.col("rank").cast("int"), "ticker")
        out = top if out is None else out.unionByName(top)
    return out


# ------------------------------------------------------ flights, radar ----

def read_flight_states(spark: SparkSession, root: str) -> DataFrame:
    return feeds.read_flight_states(Tables(spark, root).flight_payloads)


def flight_positions(spark: SparkSession, root: str) -> DataFrame:
    return fl.flight_positions(read_flight_states(spark, root))


def latest_radar_frame(spark: SparkSession, root: str) -> DataFrame:
    return feeds.latest_radar_frame(Tables(spark, root).radar_payloads)
