"""Merkle manifest of a table: one root over all rows, and a proof of each row against it.

Rows are the leaves of one binary tree per group; the groups' roots are the leaves of one more
tree. Every tree is cut into superblocks of ``2 ** bits`` neighbouring nodes. A first pass reduces
each superblock to its top node, and the far fewer tops are proven the same way. A second pass
brings the leaves of a superblock together with the outer nodes that its proofs need, and ends the
reduction, joins the proofs and folds claimed leaves up to the root in one go.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import settled

BITS = 12  # levels that one task reduces: 4096 leaves
NODES = "tree string, place long, total long"
PROOF = "siblings array<string>, sides string"


def digest_of(*values: Column) -> Column:
    """SHA-256 of the values: ``-`` for null, else the count of bytes, a colon and the text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts)).cast("binary"), 256)


def _joined(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _levels(digests: list[str], total: int, bits: int) -> list[list[str]]:
    """A superblock's nodes level by level, up to its top; ``total`` counts the whole tree's."""
    levels = [digests]
    for _ in range(min(bits, (total - 1).bit_length())):
        below = levels[-1]
        levels.append([_joined(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def fold(digest: str, siblings: list[str], sides: str) -> str:
    """The root that ``digest`` leads to: ``sides`` tells where each level's sibling stands.

    ``L`` is to the left, ``R`` to the right, ``-`` means that the node has none.
    """
    found = iter(siblings)
    for side in sides:
        digest = (_joined(digest) if side == "-" else _joined(next(found), digest) if side == "L"
                  else _joined(digest, next(found)))
    return digest


def numbered(nodes: DataFrame, tree: str, *order: str) -> DataFrame:
    """``nodes`` with their ``place`` (from 0) in their tree's order, and the tree's ``total``.

    Ranges of the order are sorted side by side; counts of each range give the places.
    """
    by = [F.col(c).asc_nulls_first() for c in (tree, *order)]
    rows = settled(nodes.repartitionByRange(*by).sortWithinPartitions(*by)
                   .withColumn("_row", F.monotonically_increasing_id())
                   .withColumn("_range", F.spark_partition_id()))
    runs = rows.groupBy(tree, "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(tree)
    runs = runs.select(tree, "_range", F.sum("_n").over(whole).alias("total"), (
        F.sum("_n").over(whole.orderBy("_range")) - F.col("_n") - F.col("_first")).alias("_shift"))
    return (rows.join(runs, [tree, "_range"])
            .withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_range", "_shift"))


def _tops(nodes: DataFrame, bits: int) -> DataFrame:
    """The top node of each superblock, as nodes of a smaller tree."""
    def top(key: tuple[str, int], block: pd.DataFrame) -> pd.DataFrame:
        total = int(block["total"].iloc[0])
        digest = _levels(block.sort_values("place")["digest"].tolist(), total, bits)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "total": [((total - 1) >> bits) + 1],
                             "digest": [digest]})

    return nodes.select("tree", "place", "total", "digest").groupBy(
        "tree", F.shiftright("place", bits).alias("block")).applyInPandas(
        top, f"{NODES}, digest string")


def _outer(nodes: DataFrame, bits: int) -> DataFrame:
    """For each superblock of ``nodes``: what stands above it, and its tree's ``root``."""
    tops = settled(_tops(nodes, bits))
    if tops.where("total > 1").isEmpty():
        return tops.select("tree", F.col("place").alias("block"), F.lit("").alias("sides"),
                           F.array().cast("array<string>").alias("siblings"),
                           F.col("digest").alias("root"))
    return _proven(tops.withColumn("claimed", F.lit(None).cast("string")), _outer(tops, bits), bits).select(
        "tree", F.col("place").alias("block"), "sides", "siblings", "root")


def _proven(nodes: DataFrame, outer: DataFrame, bits: int) -> DataFrame:
    """``nodes`` with their proofs, what their claimed digests fold to, and the roots in ``outer``."""
    roots = [c for c in outer.columns if c not in ("tree", "block", "siblings", "sides")]
    kept = [f for f in nodes.schema.fields if f.name not in ("total", "claimed")]
    names = [f.name for f in kept]

    def finish(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        levels = _levels(block["digest"].tolist(), int(block["total"].iloc[0]), bits)[:-1]
        rest, rest_sides = list(above["siblings"].iloc[0]), above["sides"].iloc[0]
        siblings, sides, folded = [], [], []
        for at, claimed in enumerate(block["claimed"].where(block["claimed"].notna(), block["digest"])):
            own, where = [], ""
            for level in levels:
                if at ^ 1 < len(level):
                    own.append(level[at ^ 1])
                    where += "L" if at & 1 else "R"
                else:
                    where += "-"
                at >>= 1
            siblings.append(own + rest)
            sides.append(where + rest_sides)
            folded.append(fold(claimed, siblings[-1], sides[-1]))
        return block[names].assign(siblings=siblings, sides=sides, folded_root=folded,
                                   **{root: above[root].iloc[0] for root in roots})

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), PROOF,
                        "folded_root string", *(f"{root} string" for root in roots)])
    return (nodes.groupBy("tree", F.shiftright("place", bits))
            .cogroup(outer.groupBy("tree", "block"))
            .applyInPandas(finish, schema))


def manifest(rows: DataFrame, columns: list[str], key: str, group: str,
             received: dict[str, str] | None = None, bits: int = BITS) -> DataFrame:
    """One root over all ``rows``, and per row its proof.

    The digests of ``columns`` are the leaves. Within a ``group`` they are ordered by the integer
    ``key``, equal keys by digest, nulls first; groups are ordered by their bytes, null first.
    Returns ``key``, ``leaf``, ``subroot`` (of the group), ``root``, the proof as ``siblings`` and
    ``sides`` (see :func:`fold`), and ``folded_root``: where the row leads with that proof. If
    ``received`` names, for some of ``columns``, other ones with what a copy of the table holds, the
    copy is folded; where it differs from the row, it does not lead to ``root``. Repeated rows are
    leaves of their own; an empty table gives an empty manifest.
    """
    held = {c: F.col(f"`{(received or {}).get(c, c)}`") for c in columns}
    differs = reduce(or_, (~F.col(f"`{c}`").eqNullSafe(v) for c, v in held.items() if c in (received or {})),
                     F.lit(False))
    # Without nulls, so that the key can tell groups apart in joins; "-" comes before "=".
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("-"))
    leaves = settled(rows.select(
        tree.alias("tree"), F.col(f"`{key}`").alias("key"),
        digest_of(*(F.col(f"`{c}`") for c in columns)).alias("digest"),
        F.when(differs, digest_of(*held.values())).alias("claimed")))
    leaves = settled(numbered(leaves, "tree", "key", "digest"))
    above = settled(_outer(leaves, bits))
    groups = numbered(above.where("block = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("root").alias("digest"),
        F.lit(None).cast("string").alias("claimed")), "tree", "group")
    top = _proven(groups, _outer(groups, bits), bits).select(
        F.col("group").alias("tree"), F.col("digest").alias("subroot"), F.col("root"),
        F.col("siblings").alias("last"), F.col("sides").alias("last_sides"))
    joined = above.drop("root").join(top, "tree").select(
        "tree", "block", F.concat("siblings", "last").alias("siblings"),
        F.concat("sides", "last_sides").alias("sides"), "subroot", "root")
    return _proven(leaves, joined, bits).select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "siblings", "sides",
        "folded_root")
