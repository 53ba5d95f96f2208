"""Approximate nearest neighbours with a permutation index.

Every vector is represented by the order of its nearest pivots. Each shard posts its vectors in
one inverted list per pivot, with the pivot's place in their order. A query reads the lists of
its own pivots, ranks vectors by footrule distance between the orders, and compares the best
of them exactly. Equal vectors are indexed once, so many copies of one leave no other out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 256  # a fixed number of vectors, those with the smallest hash of their key
PREFIX = 96  # nearest pivots kept of each vector's order
SHARE = 0.12  # of the different vectors of each shard, the part that is compared exactly
QUERIES = 5_000  # queries that one pass over the vectors answers


def usable(batch: pa.RecordBatch, width: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Keys and unit vectors of the rows with finite components and a length above zero."""
    keys, rows = [], []
    for key, vector in zip(batch.column("key").to_pylist(), batch.column("vector").to_pylist(),
                           strict=True):
        if key is not None and vector and None not in vector and width in (None, len(vector)):
            width = len(vector)
            keys.append(key)
            rows.append(vector)
    found = np.array(rows, dtype=np.float64).reshape(len(rows), width or 0)
    with np.errstate(all="ignore"):
        scaled = found / np.abs(found).max(axis=1, keepdims=True, initial=0)
        scaled /= np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
    good = np.isfinite(scaled).all(axis=1) & np.isfinite(found).all(axis=1)
    return np.array(keys, dtype=np.int64)[good], scaled[good]


def orders(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """The ``prefix`` nearest pivots of each vector, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :prefix]


class Shard:
    """Different vectors with their inverted lists: for each pivot, who has it, in what place."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, prefix: int):
        vectors = np.ascontiguousarray(vectors + 0.0)  # makes -0.0 equal to 0.0
        rows = vectors.view(np.dtype((np.void, vectors.strides[0]))).ravel()
        _, first, same = np.unique(rows, return_index=True, return_inverse=True)
        self.vectors, self.prefix = vectors[first], prefix
        same, self.keys = np.unique(np.stack([same, keys]), axis=1)  # by vector, then by key
        self.begins = np.searchsorted(same, np.arange(len(first) + 1))
        order = orders(self.vectors, pivots, prefix)
        flat = np.argsort(order.ravel(), kind="stable")
        self.who, self.place = flat // prefix, flat % prefix
        self.starts = np.searchsorted(order.ravel()[flat], np.arange(len(pivots) + 1))

    def nearest(self, key: int, query: np.ndarray, order: np.ndarray, count: int, share: float
                ) -> tuple[np.ndarray, np.ndarray]:
        """Keys and cosines of the best vectors but the query's own, nearest first."""
        near = np.zeros(len(self.vectors))
        for place, pivot in enumerate(order):
            part = slice(self.starts[pivot], self.starts[pivot + 1])
            near[self.who[part]] += self.prefix - np.abs(self.place[part] - place)
        most = max(20 * count, int(share * len(near)) + 1)
        least = self.keys[self.begins[:-1]]
        at = np.lexsort((least, -near))[:most] if most < len(near) else np.arange(len(near))
        scores = (self.vectors[at] * query).sum(axis=1)
        # The least keys of each vector are enough, with one more for the query's own.
        held = np.minimum(self.begins[at + 1] - self.begins[at], count + 1)
        each = np.repeat(np.arange(len(at)), held)
        keys = self.keys[self.begins[at[each]] + np.arange(len(each))
                         - np.repeat(np.cumsum(held) - held, held)]
        keys, scores = keys[keys != key], scores[each][keys != key]
        best = np.lexsort((keys, -scores))[:count]
        return keys[best], scores[best]


def search(vectors: DataFrame, queries: DataFrame, count: int = 5, key: str = "vec_id",
           vector: str = "embedding", share: float = SHARE) -> DataFrame:
    """The ``count`` nearest rows of ``vectors`` found for each row of ``queries``, by cosine.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller key;
    a row is never its own neighbour. Keys are integers. Rows whose vector is null, zero, of
    another width than the pivots, or not finite take no part. Repeated rows count once.
    Queries are taken in blocks of bounded size, each searched in one pass over all vectors.
    """
    spark = vectors.sparkSession
    rows = vectors.select(vectors[key].alias("key"), vectors[vector].alias("vector"))
    asked = queries.select(queries[key].alias("key"), queries[vector].alias("vector"))
    chosen = rows.where("vector is not null").orderBy(F.xxhash64("key"), "key").limit(PIVOTS)
    pivots = usable(chosen.toArrow().combine_chunks().to_batches()[0], None)[1] \
        if chosen.count() else np.empty((0, 0))
    blocks = asked.count() // QUERIES + 1
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block).toArrow()
        ids, units = usable(part.combine_chunks().to_batches()[0], pivots.shape[1]) \
            if part.num_rows and len(pivots) else (np.empty(0, np.int64), np.empty((0, 0)))
        ids, first = np.unique(ids, return_index=True)
        shared = spark.sparkContext.broadcast((pivots, ids, units[first]))
        some = rows.mapInArrow(_searcher(shared, count, share),
                               "query_id long, vec_id long, score double")
        found = some if found is None else found.union(some)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score"))


def _searcher(shared, count: int, share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots, ids, units = shared.value
        prefix = min(PREFIX, len(pivots))
        if not len(ids):
            return
        asked = orders(units, pivots, prefix)
        best: list[dict[int, float]] = [{} for _ in ids]
        for batch in batches:
            keys, vectors = usable(batch, pivots.shape[1])
            if not len(keys):
                continue
            shard = Shard(keys, vectors, pivots, prefix)
            for i, key in enumerate(ids):
                best[i].update(zip(*(a.tolist() for a in shard.nearest(
                    key, units[i], asked[i], count, share)), strict=True))
                if len(best[i]) > count:
                    best[i] = dict(sorted(best[i].items(), key=lambda e: (-e[1], e[0]))[:count])
        rows = [(int(key), other, score) for key, found in zip(ids, best, strict=True)
                for other, score in found.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
             pa.array([r[2] for r in rows], pa.float64())], names=["query_id", "vec_id", "score"])

    return run
