"""Near-duplicate documents by a chosen-path join on word shingles.

Equal shingle sets are joined first, by their digest. The distinct sets then go down random
trees: each node of a tree samples a token that its sets may share, and splits them by it.
Two sets that are 0.8 alike stay together for three splits with probability 0.8 ** 3, so twelve
trees part fewer than one such pair in five thousand. Sets that met and may be similar, going by
their least shingles, form families; within a family all pairs are compared on all shingles.
Large buckets and families are dealt to blocks, and each pair of blocks is compared on its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import settled, slices, small_side, words
from marketlens.llm.components import components

TREES = 12
SPLITS = 3  # of each tree; sets that are still together then are compared
BLOCK = 1024  # sets of a block
BLOCK_SHINGLES = 1 << 20  # shingles of a block, unless one set has more
COLUMNS = 4096  # shared shingles that are counted at once
TOKENS = 64  # tokens sampled from each set for the splits
LEAST = 256  # least shingles kept of each set, to compare it by
SURE = 0.1  # four standard errors of a similarity estimated from that many
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX_2 = np.uint64(0xBF58476D1CE4E5B9)


def _mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(31))) * _MIX
    value = (value ^ (value >> np.uint64(29))) * _MIX_2
    return value ^ (value >> np.uint64(32))


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; of a shorter text, as a whole."""
    found = words(text)
    one = np.fromiter(map(zlib.crc32, found), dtype=np.uint64, count=len(found))
    size = min(size, len(one))
    if not size:
        return one
    runs = np.full(len(one) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        runs = _mixed(runs + one[i:len(one) - size + 1 + i])
    return np.unique(runs)


def sampled_tokens(runs: np.ndarray) -> np.ndarray:
    """The least shingle of each of ``TOKENS`` equal ranges; an empty range takes the next one's."""
    edges = np.arange(TOKENS, dtype=np.uint64) << np.uint64(64 - TOKENS.bit_length() + 1)
    at = np.searchsorted(runs, edges)
    return runs[at % len(runs)]


def paths(tokens: np.ndarray) -> np.ndarray:
    """Node of each tree that each set ends in: a row per set."""
    node = np.broadcast_to(_mixed(np.arange(1, TREES + 1, dtype=np.uint64)),
                           (len(tokens), TREES)).copy()
    for _ in range(SPLITS):
        which = (node >> np.uint64(20)) % np.uint64(TOKENS)
        node = _mixed(node + np.take_along_axis(tokens, which.astype(np.int64), axis=1))
    return node.view(np.int64)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of ``sets`` share."""
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = times > 1
    row, column = row[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column)
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(common.sum()), COLUMNS):
        start, end = np.searchsorted(column, (first, first + COLUMNS))
        has = np.zeros((len(sets), column[end - 1] - first + 1), np.float32)
        has[row[start:end], column[start:end] - first] = 1
        shared += has @ has.T
    return shared


def alike(sets: list[np.ndarray], sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Which two of ``sets`` reach ``threshold``, or may reach it where shingles are missing.

    A set with fewer shingles than its size holds the least of them. Two sets are compared on
    the range in which both are complete.
    """
    every = np.iinfo(np.uint64).max
    ends = np.array([every if len(s) == size else s[-1]
                     for s, size in zip(sets, sizes, strict=True)], np.uint64)
    until = np.minimum(ends[:, None], ends)
    held = np.stack([np.searchsorted(s, end, side="right")
                     for s, end in zip(sets, until, strict=True)])
    shared = overlaps(sets).astype(np.float64)
    near = shared / (held + held.T - shared) >= threshold - SURE * (until < every)
    return near & (np.minimum(sizes[:, None], sizes) >= threshold * np.maximum(sizes[:, None], sizes))


def first_linked(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row linked with it, also through others."""
    label = np.arange(len(near))
    while True:
        lower = np.minimum(label, np.where(near, label, len(near)).min(axis=1))
        if (lower == label).all():
            return label
        label = lower


def _sketches(docs: DataFrame, kind: str, size: int) -> DataFrame:
    """Per document: the hash of its text, its set's digest and size, least shingles, and nodes in all trees."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [shingles(text, size) for text in batch.column("text").to_pylist()]
            full = np.array([len(s) > 0 for s in sets], dtype=bool)
            sets = [s for s in sets if len(s)]
            tokens = np.array([sampled_tokens(s) for s in sets], np.uint64).reshape(-1, TOKENS)
            nodes = paths(tokens)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").filter(pa.array(full)),
                 batch.column("print").filter(pa.array(full)),
                 pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) for s in sets],
                          pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([s[:LEAST].tobytes() for s in sets], pa.binary()),
                 pa.ListArray.from_arrays(
                     pa.array(np.arange(len(sets) + 1) * nodes.shape[1], pa.int32()),
                     pa.array(nodes.ravel(), pa.int64()))],
                names=["key", "print", "set", "size", "least", "nodes"])

    return docs.withColumn("print", F.xxhash64("text")).mapInArrow(
        sketch, f"key {kind}, print long, set long, size long, least binary, nodes array<long>")


def _links(rows: DataFrame, threshold: float, shingle_size: int | None = None) -> DataFrame:
    """Links ``a``, ``b`` that join what is alike, and the number ``n`` of sets alike to ``a``.

    ``rows`` has ``bucket``, ``set``, ``size`` and ``value`` (least shingles, or the text if
    ``shingle_size`` is given). The sets of a bucket are dealt to ``blocks`` blocks. Those with
    ``settled`` are dealt to ``settled_blocks`` others, and not compared with each other. One
    set may have several rows, one for each pair of blocks, whose ``n`` add up.
    """
    kept = F.col("settled_blocks")
    block = F.when(F.col("settled"), F.pmod(F.xxhash64("set"), kept)).otherwise(
        kept + F.pmod(F.xxhash64("set"), F.col("blocks")))
    others = F.sequence(F.when(F.col("settled"), kept).otherwise(F.lit(0).cast("long")),
                        kept + F.col("blocks") - 1)
    pairs = (rows.where("blocks > 0").withColumn("block", block)
             .withColumn("other", F.explode(others))
             .select(F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other"))
                     .alias("pair"),
                     F.signum(F.col("block") - F.col("other")).cast("long").alias("side"),
                     "set", "size", "value"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (row for batch in slices(batches, "value")
                 for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        out: list[np.ndarray] = []
        for _, group in groupby(found, itemgetter(0)):
            _, side, ids, sizes, values = zip(*group, strict=True)
            if len(ids) > 1:
                sets = [np.frombuffer(v, np.uint64) if shingle_size is None
                        else shingles(v, shingle_size) for v in values]
                side, ids = np.array(side), np.array(ids)
                near = alike(sets, np.array(sizes), threshold)
                near &= (side[:, None] == 0) | (side[:, None] != side)
                np.fill_diagonal(near, False)
                some = near.any(axis=1)
                out.append(np.stack([ids, ids[first_linked(near)], near.sum(axis=1)])[:, some])
            if len(out) >= 1000:
                yield _numbers(out)
                out = []
        if out:
            yield _numbers(out)

    return (pairs.repartition("pair").sortWithinPartitions("pair")
            .mapInArrow(compare, "a long, b long, n long"))


def _numbers(parts: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(parts, axis=1)],
                                      names=["a", "b", "n"])


def _families(sets: DataFrame, threshold: float) -> DataFrame:
    """``node`` and ``component`` of the sets that met in a tree and may be similar.

    In large buckets, all sets are compared with the first one before. What that joins needs no
    more comparisons within itself, so a large group of near copies takes few.
    """
    live = sets.select("set", F.explode("nodes").alias("bucket"))
    buckets = (live.groupBy("bucket").agg(F.count("*").alias("met"), F.min("set").alias("first"),
                                          F.bit_xor(F.xxhash64("set")).alias("members"))
               .where("met > 1").groupBy("met", "first", "members")
               .agg(F.min("bucket").alias("bucket")))  # the same sets often meet in many trees
    live = settled(live.join(buckets.select("bucket", "met", "first"), "bucket"))
    least = sets.select("set", "size", F.col("least").alias("value"))
    one = F.lit(1).cast("long")
    stars = (live.where(F.col("met") > BLOCK).withColumn("settled", F.col("set") != F.col("first"))
             .withColumn("blocks", one).withColumn("settled_blocks", F.ceil(F.col("met") / BLOCK)))
    joined = settled(_links(stars.join(least, "set"), threshold).select("a", "b").distinct())
    live = (live.join(components(joined).withColumnRenamed("node", "set"), "set", "left")
            .withColumn("component", F.coalesce("component", "set")))
    main = (live.groupBy("bucket", "component").agg(F.count("*").alias("n"))
            .groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("main")))
    rest = (live.join(main, "bucket")
            .withColumn("settled", F.col("component") == F.col("main")["component"])
            .withColumn("blocks", F.ceil((F.col("met") - F.col("main")["n"]) / BLOCK))
            .withColumn("settled_blocks", F.ceil(F.col("main")["n"] / BLOCK)))
    more = _links(rest.join(least, "set"), threshold).select("a", "b")
    return components(settled(joined.union(more).distinct()))


def _similar(families: DataFrame, texts: DataFrame, docs: DataFrame, threshold: float,
             size: int) -> DataFrame:
    """Links of all pairs within ``families`` that reach ``threshold`` on all their shingles."""
    members = settled(families.withColumnsRenamed({"node": "set", "component": "bucket"}).join(
        texts.select("set", "size", "key", "print"), "set"))
    blocks = members.groupBy("bucket").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK, F.sum("size") / BLOCK_SHINGLES)).alias("blocks"))
    whole = docs.select("key", F.xxhash64("text").alias("print"), F.col("text").alias("value"))
    rows = (whole.join(small_side(members), ["key", "print"]).dropDuplicates(["set"]).join(blocks, "bucket")
            .withColumn("settled", F.lit(False)).withColumn("settled_blocks", F.lit(0).cast("long")))
    return _links(rows, threshold, size)


def _classes(docs: DataFrame, kind: str, threshold: float, size: int) -> tuple[DataFrame, DataFrame]:
    """Each document's ``set``, and the class of each set.

    The first has ``key``, ``print`` (hash of the text) and ``set``; the second ``set``,
    ``component``, the least ``key`` and ``print`` with that set, ``n`` documents and ``n_links``.
    """
    found = settled(_sketches(docs.where("key is not null"), kind, size))
    texts = settled(found.groupBy("set").agg(
        F.min(F.struct("key", "print")).alias("one"), F.count("*").alias("n"),
        F.first("size").alias("size")).select("set", "one.*", "n", "size"))
    sets = found.join(texts.select("set", "key", "print"), ["set", "key", "print"]).dropDuplicates(
        ["set", "key", "print"])
    links = settled(_similar(_families(sets, threshold), texts, docs, threshold, size))
    degree = links.groupBy(F.col("a").alias("set")).agg(F.sum("n").alias("n_links"))
    return found, (texts.join(components(links).withColumnRenamed("node", "set"), "set", "left")
                   .withColumn("component", F.coalesce("component", "set"))
                   .join(degree, "set", "left"))


def similar_documents(docs: DataFrame, threshold: float = 0.8, size: int = 5,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key``, ``class_id``, ``n_links`` and ``n_copies``.

    Documents are linked when the Jaccard similarity of their shingle sets reaches
    ``threshold``; ``class_id`` is the least key of all documents linked directly or through
    others. ``n_links`` counts the different texts that this one is linked with directly.
    ``n_copies`` counts the other documents with the same shingles. Null keys and texts without
    words form no class with others. Repeated rows give repeated rows.
    """
    kind = docs.schema[key].dataType.simpleString()
    docs = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    found, grouped = _classes(docs, kind, threshold, size)
    least = grouped.groupBy("component").agg(F.min("key").alias("class_id"))
    classes = grouped.join(least, "component").select(
        "set", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.col("n") - 1).alias("n_copies"))
    alone = docs.where((F.col("key").isNull()) | ~F.coalesce(
        F.col("text").rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]"), F.lit(False)))
    none = F.lit(0).cast("long")
    return (found.join(classes, "set")
            .select(F.col("key").alias(key), "class_id", "n_links", "n_copies")
            .union(alone.select("key", "key", none, none)))


def one_of_each(docs: DataFrame, threshold: float = 0.8, size: int = 5, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """``docs`` with one document of each class of similar ones: the one with the least key.

    Of different texts under one key, each counts on its own, so that no unique text is lost; of
    rows with equal key and text, one stays. Null keys and texts without words have no class and stay.
    """
    kind = docs.schema[key].dataType.simpleString()
    found, grouped = _classes(docs.select(docs[key].alias("key"), docs[text].alias("text")), kind,
                              threshold, size)
    first = Window.partitionBy("component").orderBy("key", "print")
    kept = grouped.withColumn("kept", F.row_number().over(first) == 1).select(
        "set", "kept", F.col("key").alias("first"), F.col("print").alias("first_print"))
    counted = found.groupBy("set", "key", "print").agg(F.count("*").alias("times")).join(kept, "set").select(
        F.col("key").alias("k"), F.col("print").alias("p"), "times", (
            F.col("kept") & (F.col("key") == F.col("first")) & (F.col("print") == F.col("first_print"))).alias("stays"))
    odd = settled(counted.where("not stays or times > 1"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
                       docs[key].alias("k"), F.xxhash64(docs[text]).alias("p"))
    repeated = rows.join(small_side(odd.where("stays")), ["k", "p"], "left_semi").dropDuplicates(["k", "p"])
    return rows.join(small_side(odd), ["k", "p"], "left_anti").unionByName(repeated).select("doc.*")
