"""Security profiles: latest usable key-value bag per symbol and kind.

Profiles land as raw JSON objects, one per fetch and kind ('full' or
'fast'). A usable fetch has HTTP status 200 and a body that parses as an
object; the latest usable fetch of each (symbol, kind) is current. Values
keep their JSON type, so numbers, numeric strings and text can be told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.jsonfn import as_number, as_text, parse_object


def parsed(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("bag", parse_object("body"))


def usable(profiles: DataFrame) -> DataFrame:
    return parsed(profiles).where((F.col("status") == 200) & F.col("bag").isNotNull())


def unusable(profiles: DataFrame) -> DataFrame:
    """Failed or unparsable fetches, set aside for inspection."""
    df = parsed(profiles)
    return df.where(F.col("status").isNull() | (F.col("status") != 200)
                    | F.col("bag").isNull()).drop("bag")


def latest_bags(profiles: DataFrame) -> DataFrame:
    """symbol, kind, fetched_at, bag (map<string,variant>) of the latest usable fetch."""
    winner = F.max_by(F.struct("fetched_at", "body"), "fetched_at")
    latest = (usable(profiles).groupBy("symbol", "kind").agg(winner.alias("w"))
              .select("symbol", "kind", "w.fetched_at", "w.body"))
    return latest.select("symbol", "kind", "fetched_at", parse_object("body").alias("bag"))


def read_profiles(profiles: DataFrame) -> DataFrame:
    """One row per (symbol, kind, key) of the current bags with num and text values."""
    bags = latest_bags(profiles)
    kv = bags.select("symbol", "kind", "fetched_at", F.explode("bag").alias("key", "v"))
    return kv.select("symbol", "kind", "key", as_number(F.col("v")).alias("num"),
                     as_text(F.col("v")).alias("text"), "fetched_at")


def num(key: str, bag: str) -> Column:
    """The number under ``key`` of a bag of ``wide_bags``."""
    return F.col(f"{bag}_numbers")[key]


def text(key: str, bag: str) -> Column:
    return F.col(f"{bag}_texts")[key]


def first_num(keys, bag: str) -> Column:
    """First non-null num among alias keys (0 counts)."""
    return F.coalesce(*[num(k, bag) for k in keys])


def _values(bag: str, parse) -> Column:
    return F.transform_values(bag, lambda key, value: parse(value))


def wide_bags(profiles: DataFrame) -> DataFrame:
    """symbol, full, fast: the current full and fast bags side by side (null when absent).

    ``full_numbers``, ``full_texts`` and their ``fast`` twins hold the values by key, each parsed
    once. One aggregation by symbol; ``max_by`` skips rows whose ordering is null,
    so each bag comes from the latest usable fetch of its own kind.
    """
    rows = usable(profiles).drop("bag")
    latest = rows.groupBy("symbol").agg(
        F.max_by("body", F.when(F.col("kind") == "full", F.col("fetched_at"))).alias("_full"),
        F.max_by("body", F.when(F.col("kind") == "fast", F.col("fetched_at"))).alias("_fast"))
    bags = latest.select("symbol", parse_object("_full").alias("full"),
                         parse_object("_fast").alias("fast"))
    return bags.select("*", *[
        _values(kind, parse).alias(f"{kind}_{name}")
        for kind in ("full", "fast") for name, parse in (("numbers", as_number), ("texts", as_text))])
