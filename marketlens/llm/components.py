"""Connected components of a link table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import settled


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is linked with, for all nodes of ``links``.

    ``links`` has the integer columns ``a`` and ``b``; self links and repeats do no harm, nulls
    are left out. Large-star and small-star steps alternate until nothing moves: every round
    hangs nodes from the least neighbour known, which needs few rounds even for long chains.
    """
    links = links.select("a", "b").where("a <> b")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            "a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                           F.col("m").alias("b"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
                            ).where("a <> b").distinct()
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = settled(small.union(least).where("a <> b").distinct())
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b").distinct()))
