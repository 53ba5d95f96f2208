"""Headline mood per symbol and day, set against the price move that follows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefn import local_date
from ..sources.bars import normalize_symbol
from .gaps import symbol_zones
from .sentiment import score_sentiment

ARTICLE = ["symbol", "title", "published_at"]


def headline_moves(items: DataFrame, lexicon: DataFrame, clean: DataFrame) -> DataFrame:
    """Per symbol and exchange-local day: articles, their mean score and the next return.

    Articles with the same title and time count once per symbol, whichever provider or reply
    brought them. The return runs from the latest close up to that day to the first one after
    it; it is null where either is missing or the earlier close is 0.
    """
    articles = (items.where("published_at is not null and title not in ('', '[Removed]')")
                .select(normalize_symbol("query").alias("symbol"), "title", "published_at")
                .distinct())
    daily = (score_sentiment(articles, lexicon, ARTICLE).join(symbol_zones(clean), "symbol")
             .groupBy("symbol", local_date("published_at", "zone").alias("date"))
             .agg(F.count("*").alias("n_headlines"), F.avg("score").alias("mean_score")))
    days = daily.join(clean.select("symbol", "date", "close"), ["symbol", "date"], "full")
    per_symbol = Window.partitionBy("symbol")
    upto = per_symbol.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    later = per_symbol.orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    moves = days.select("symbol", "date", "n_headlines", "mean_score",
                        F.last("close", ignorenulls=True).over(upto).alias("a"),
                        F.last("close", ignorenulls=True).over(later).alias("b"))
    return moves.where("n_headlines is not null").select(
        "symbol", "date", "n_headlines", "mean_score",
        (F.try_divide("b", "a") - 1).alias("next_return"))
