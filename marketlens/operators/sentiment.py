"""Headline polarity from a word lexicon, with intensifiers and negations.

Titles are tokenised in place, exploded to one row per token and joined to
the lexicon; only tokens the lexicon knows are kept before the shuffle that
regroups them per headline, so the shuffle carries a small share of the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import r2
from ..functions.text import WORD_PATTERN

# Negated words count at this multiple of their polarity.
NEGATION_FACTOR = -0.5
# Per-headline label thresholds on the unrounded score.
POS_ABOVE, NEG_BELOW = 0.1, -0.1
# Per-symbol mood thresholds on the mean of rounded scores.
MOOD_POS_AT, MOOD_NEG_AT = 0.15, -0.15


def score_sentiment(items: DataFrame, lexicon: DataFrame, keys, title: str = "title"
                    ) -> DataFrame:
    """Add ``score`` in [-1, 1] to every row of ``items`` (identified by ``keys``).

    A word with polarity p scores p, times the intensity m of an intensifier
    just before it, times -0.5 when the word before that (or before the
    intensifier) is a negation; each contribution is clipped to [-1, 1] and
    the score is their mean, 0 when nothing scores.
    """
    tokens = items.select(*keys, F.posexplode(
        F.regexp_extract_all(F.lower(F.col(title)), F.lit(WORD_PATTERN), 0)).alias("i", "tok"))
    lex = lexicon.select(F.col("word").alias("tok"), "polarity", "intensity", "is_negation")
    known = tokens.join(lex, "tok")
    w = Window.partitionBy(*keys).orderBy("i")
    prev_i, prev2_i = F.lag("i", 1).over(w), F.lag("i", 2).over(w)
    known = known.select(
        *keys, "i", "polarity",
        F.when(prev_i == F.col("i") - 1, F.lag("intensity", 1).over(w)).alias("m"),
        F.when(prev_i == F.col("i") - 1, F.lag("is_negation", 1).over(w)).alias("neg1"),
        F.when(prev2_i == F.col("i") - 2, F.lag("is_negation", 2).over(w)).alias("neg2"))
    negated = F.when(F.col("m").isNotNull(), F.col("neg2")).otherwise(F.col("neg1"))
    contrib = (F.col("polarity") * F.coalesce("m", F.lit(1.0))
               * F.when(negated, F.lit(NEGATION_FACTOR)).otherwise(F.lit(1.0)))
    clipped = F.least(F.greatest(contrib, F.lit(-1.0)), F.lit(1.0))
    scores = (known.where(F.col("polarity").isNotNull())
              .groupBy(*keys).agg(F.avg(clipped).alias("score")))
    return (items.join(scores, list(keys), "left")
            .withColumn("score", F.coalesce("score", F.lit(0.0))))


def label_sentiment(scored: DataFrame) -> DataFrame:
    """POS / NEG / NEU from the unrounded score, plus the score rounded to 2 places."""
    s = F.col("score")
    label = F.when(s > POS_ABOVE, "POS").when(s < NEG_BELOW, "NEG").otherwise("NEU")
    return scored.withColumn("label", label).withColumn("score_r2", r2(s))


def overall_sentiment(feed: DataFrame, key: str = "query") -> DataFrame:
    """Mood per key from the exact mean of rounded scores (null counts as 0)."""
    score = F.coalesce(F.col("score"), F.lit(0.0)).cast("decimal(12,2)")
    agg = feed.groupBy(key).agg(F.count(F.lit(1)).alias("n_headlines"),
                                F.avg(score).alias("_avg"))
    label = (F.when(F.col("_avg") >= F.lit(MOOD_POS_AT).cast("decimal(12,2)"), "POS")
             .when(F.col("_avg") <= F.lit(MOOD_NEG_AT).cast("decimal(12,2)"), "NEG")
             .otherwise("NEU"))
    return agg.select(key, "n_headlines", F.col("_avg").cast("double").alias("avg_score"),
                      label.alias("label"))
