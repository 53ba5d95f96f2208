"""Hard negatives for training embeddings, found exactly with an inverted multi-index.

Two codebooks, one for each half of the components, form the cells of the index. For an anchor,
each code has a bound: no vector under it scores higher on that half, going by the code's centre
and radius. A heap walks the two sorted lists of bounds and visits cells by their sum. The walk
stops when no cell ahead can reach what has been found, so its results are certain. Cells are
dealt to shards of bounded size, and an anchor only goes to shards that its bounds do not rule out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.common import settled

SAMPLE = 20_000  # vectors that the codebooks are learned from, those with the least hash of their key
CELL = 256  # vectors of a cell on average, as long as that takes at most MOST_CODES codes
MOST_CODES = 256
ROUNDS = 8  # of moving the codes' centres
SHARD = 16_384  # vectors that one task searches
ASKED = 4_096  # anchors that it searches them for
EXACT = {np.float32: 2.0 ** 24, np.float64: 2.0 ** 53}  # integers up to here are exact


class Half(NamedTuple):
    """Centres and radii of the codes for one half of the components."""

    part: slice
    centres: np.ndarray
    radii: np.ndarray

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The code of each vector, and how far it is from the centre."""
        own = vectors[:, self.part]
        code = np.argmax(own @ self.centres.T - (self.centres ** 2).sum(axis=1) / 2, axis=1)
        return code, np.sqrt(((own - self.centres[code]) ** 2).sum(axis=1))

    def bounds(self, vectors: np.ndarray) -> np.ndarray:
        """What a vector under each code can add to the score at most; a row per vector."""
        own = vectors[:, self.part]
        far = np.sqrt((own ** 2).sum(axis=1))[:, None] * self.radii
        most = own @ self.centres.T + far
        return most + 1e-9 * (np.abs(most) + far) + 0.5  # more than rounding can take away


def learned(sample: np.ndarray, part: slice, codes: int) -> Half:
    """Codes that the sampled vectors gather around, by Lloyd's rounds from a spread start."""
    own = sample[:, part]
    half = Half(part, own[np.linspace(0, len(own) - 1, codes).astype(int)], np.zeros(codes))
    for _ in range(ROUNDS):
        code, _ = half.nearest(sample)
        filled, code, counts = np.unique(code, return_inverse=True, return_counts=True)
        sums = np.zeros((len(filled), own.shape[1]))
        np.add.at(sums, code, own)
        half.centres[filled] = sums / counts[:, None]
    return half


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs of codes with the sum of their bounds, highest sum first."""
    one, two = np.argsort(-first), np.argsort(-second)
    heap = [(-(first[one[0]] + second[two[0]]), 0, 0)]
    while heap:
        bound, i, j = heappop(heap)
        yield -bound, int(one[i]), int(two[j])
        if j + 1 < len(two):
            heappush(heap, (-(first[one[i]] + second[two[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(one):
            heappush(heap, (-(first[one[i + 1]] + second[two[0]]), i + 1, 0))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.int64).reshape(len(values), -1)


class Shard:
    """The vectors of some cells, laid out cell by cell."""

    def __init__(self, table: pa.Table, halves: tuple[Half, Half]):
        keys, labels, code = (table.column(c).to_numpy() for c in ("key", "label", "cell"))
        vectors = _matrix(table.column("vector"))
        order = np.lexsort((labels, keys, code))
        keys, labels, code, vectors = keys[order], labels[order], code[order], vectors[order]
        same = ((keys[1:] == keys[:-1]) & (labels[1:] == labels[:-1])
                & (vectors[1:] == vectors[:-1]).all(axis=1))
        once = np.append(True, ~same)  # repeated rows count once
        self.keys, self.labels, self.vectors = keys[once], labels[once], vectors[once]
        cells, starts = np.unique(code[once], return_index=True)
        width = len(halves[1].centres)
        self.cells = {(int(c) // width, int(c) % width): (int(s), int(e)) for c, s, e in zip(
            cells, starts, np.append(starts[1:], len(self.keys)), strict=True)}
        self.longest = np.sqrt((self.vectors.astype(np.float64) ** 2).sum(axis=1).max())
        self.halves, self.ready = halves, {}

    def scorer(self, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The shard's vectors and the anchor's in the smallest type that gives exact scores."""
        most = self.longest * np.sqrt((vector.astype(np.float64) ** 2).sum())
        kind = next((k for k, limit in EXACT.items() if most < limit), np.int64)
        if kind not in self.ready:
            self.ready[kind] = self.vectors.astype(kind)
        return self.ready[kind], vector.astype(kind)

    def walk(self, vector: np.ndarray, first: np.ndarray, second: np.ndarray,
             wanted: Callable[[float], bool]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and scores of ever more cells, best bounds first, while ``wanted`` says so."""
        vectors, vector = self.scorer(vector)
        rows, scores, held, most, left = [], [], 0, 1024, len(self.cells)
        for bound, i, j in cells_by_bound(first, second):
            if not left or (not held and not wanted(bound)):
                break
            if (i, j) not in self.cells:
                continue
            start, end = self.cells[i, j]
            rows.append(np.arange(start, end))
            scores.append(vectors[start:end] @ vector)
            held, left = held + end - start, left - 1
            if held >= most:
                yield np.concatenate(rows), np.concatenate(scores).astype(np.int64)
                rows, scores, held, most = [], [], 0, 2 * most
        if held:
            yield np.concatenate(rows), np.concatenate(scores).astype(np.int64)

    def best(self, rows: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` best of the rows, equal scores by key."""
        if len(rows) > count:
            near = scores >= np.partition(scores, len(scores) - count)[len(scores) - count]
            rows, scores = rows[near], scores[near]
        order = np.lexsort((self.keys[rows], -scores))[:count]
        return rows[order], scores[order]


def _positives(shard: Shard, key: int, label: int, vector: np.ndarray, bounds, given, count: int):
    """The best vectors of the anchor's own label."""
    rows, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    for more, found in shard.walk(vector, *bounds, lambda b: len(rows) < count or b >= scores[-1]):
        fit = (shard.labels[more] == label) & (shard.keys[more] != key)
        rows, scores = shard.best(np.append(rows, more[fit]), np.append(scores, found[fit]), count)
    return [(0, int(shard.keys[r]), int(s)) for r, s in zip(rows, scores, strict=True)]


def _negatives(shard: Shard, key: int, label: int, vector: np.ndarray, bounds, given, count: int):
    """For each positive's score, the best vectors of other labels in its window."""
    none = np.empty(0, np.int64)
    found = {score: (none, none) for score, _, _ in given}

    def wanted(bound: float) -> bool:
        return any(bound >= low and (len(found[score][0]) < count or bound >= found[score][1][-1])
                   for score, low, _ in given)

    for more, scores in shard.walk(vector, *bounds, wanted):
        fit = (shard.labels[more] != label) & (shard.keys[more] != key)
        more, scores = more[fit], scores[fit]
        for score, low, high in given:
            inside = (scores >= low) & (scores <= high)
            found[score] = shard.best(np.append(found[score][0], more[inside]),
                                      np.append(found[score][1], scores[inside]), count)
    return [(score, int(shard.keys[r]), int(s)) for score, best in found.items()
            for r, s in zip(*best, strict=True)]


class Index(NamedTuple):
    """Posted vectors (``key``, ``label``, ``vector``, ``cell``, ``shard``), and what finds them."""

    posts: DataFrame
    halves: tuple[Half, Half]
    shards: list[np.ndarray]  # the cells of each

    def search(self, anchors: DataFrame, find: Callable, count: int) -> DataFrame:
        """What ``find`` returns for each anchor from each shard that can hold some of it.

        ``anchors`` has ``key``, ``label``, ``vector`` and ``given``: ``score``, ``low`` and ``high``
        of the windows that are searched, or null. Returns ``anchor``, ``asked``, ``key`` and ``score``.
        """
        spark = self.posts.sparkSession
        halves, cells = self.halves, self.shards
        shared = spark.sparkContext.broadcast((halves, cells))

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            halves, cells = shared.value
            width = len(halves[1].centres)
            for batch in batches:
                if not batch.num_rows:
                    continue
                vectors = _matrix(batch.column("vector")).astype(np.float64)
                first, second = (half.bounds(vectors) for half in halves)
                least = np.array([min((w["low"] for w in given), default=np.inf) if given is not None
                                  else -np.inf for given in batch.column("given").to_pylist()])
                for number, own in enumerate(cells):
                    most = (first[:, own // width] + second[:, own % width]).max(axis=1)
                    some = batch.filter(pa.array(most >= least))
                    yield pa.RecordBatch.from_arrays(
                        [*some.columns, pa.array(np.full(some.num_rows, number), pa.int64())],
                        names=[*some.schema.names, "shard"])

        def run(posts: pa.Table, asked: pa.Table) -> pa.Table:
            out: list[tuple[int, int, int, int]] = []
            if posts.num_rows and asked.num_rows:
                halves, _ = shared.value
                shard, vectors = Shard(posts, halves), _matrix(asked.column("vector"))
                first, second = (half.bounds(vectors.astype(np.float64)) for half in halves)
                rows = zip(*(asked.column(c).to_pylist() for c in ("key", "label", "given")), strict=True)
                for i, (key, label, given) in enumerate(rows):
                    windows = [(w["score"], w["low"], w["high"]) for w in given or ()]
                    out += [(key, *f) for f in find(shard, key, label, vectors[i], (first[i], second[i]),
                                                    windows, count)]
            columns = np.array(out, np.int64).reshape(-1, 4).T
            return pa.table(dict(zip(("anchor", "asked", "key", "score"), map(pa.array, columns), strict=True)))

        blocks = anchors.count() // ASKED + 1
        asked = anchors.mapInArrow(route, anchors.withColumn("shard", F.lit(0).cast("long")).schema)
        asked = asked.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)))
        posts = self.posts.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1))))
        return posts.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(
            run, "anchor long, asked long, key long, score long")


def hundredth(value: Column) -> Column:
    """A hundredth of a whole number, rounded down."""
    return F.floor((value - F.pmod(value, F.lit(100))).cast("decimal(38,0)") / 100).cast("long")


def scaled(vectors: DataFrame, anchors: Column, scale: int, key: str, label: str, vector: str) -> DataFrame:
    """``key``, ``label``, the integer ``vector`` and ``asks`` (whether an anchor) of usable rows."""
    numbers = F.col(f"`{vector}`").cast("array<double>")
    usable = (F.col(f"`{key}`").isNotNull() & F.col(f"`{label}`").isNotNull() & (F.size(numbers) > 0)
              & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    whole = F.transform(numbers, lambda x: F.floor(x * F.lit(float(scale))))
    return vectors.where(usable).select(F.col(f"`{key}`").cast("long").alias("key"),
                                        F.col(f"`{label}`").cast("long").alias("label"), whole.alias("vector"),
                                        F.coalesce(anchors, F.lit(False)).alias("asks"))


def build(points: DataFrame) -> Index | None:
    """The index over ``points``; None if there are none.

    The codebooks come from a sample of fixed size; every vector as wide as the sample's first is posted.
    """
    spark, count = points.sparkSession, points.count()
    rows = points.orderBy(F.xxhash64("key"), "key").limit(SAMPLE).select("vector").toArrow()
    found = rows.column("vector").to_pylist()
    if not found:
        return None
    width = len(found[0])
    sample = np.array([v for v in found if len(v) == width], np.float64)
    codes = int(np.clip(np.sqrt(count / CELL), 1, min(MOST_CODES, len(sample))))
    halves = tuple(learned(sample, part, codes) for part in (slice(0, width // 2), slice(width // 2, width)))
    shared = spark.sparkContext.broadcast(halves)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            vectors = lists.flatten().to_numpy().reshape(len(lists), width)
            (one, far), (two, far_two) = (half.nearest(vectors.astype(np.float64)) for half in shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("label"), batch.column("asks"),
                 pa.array([row.tobytes() for row in vectors], pa.binary()),
                 pa.array(one * codes + two), pa.array(far), pa.array(far_two)],
                names=["key", "label", "asks", "vector", "cell", "far", "far_two"])

    posts = settled(points.where(F.size("vector") == width).mapInArrow(
        post, "key long, label long, asks boolean, vector binary, cell long, far double, far_two double"))
    # At most one row for each of the cells.
    cells = posts.groupBy("cell").agg(F.count("*").alias("n"), F.max("far").alias("far"),
                                      F.max("far_two").alias("far_two")).orderBy("cell").collect()
    for cell in cells:
        one, two = halves[0].radii, halves[1].radii
        one[cell["cell"] // codes] = max(one[cell["cell"] // codes], cell["far"])
        two[cell["cell"] % codes] = max(two[cell["cell"] % codes], cell["far_two"])
    shards: list[list[int]] = []
    places, room = [], 0
    for cell in cells:
        parts = -(-cell["n"] // SHARD)  # a cell with very many vectors takes several shards
        if parts > 1 or cell["n"] > room:
            shards += [[] for _ in range(parts)]
            room = SHARD if parts == 1 else 0
        room -= cell["n"] if parts == 1 else 0
        for own in shards[-parts:]:
            own.append(cell["cell"])
        places.append((cell["cell"], len(shards) - parts, parts))
    place = F.broadcast(spark.createDataFrame(places, "cell long, first long, parts long"))
    posts = posts.join(place, "cell").select(
        "key", "label", "asks", "vector", "cell", (F.col("first") + F.pmod(F.xxhash64("key"), "parts")).alias("shard"))
    return Index(posts, halves, [np.array(own) for own in shards])


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, scale: int = 256, key: str = "vec_id",
                   vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its nearest ``positives``: the hardest negatives that are not too near.

    Scores are inner products of the components times ``scale``, rounded down; they must fit 64 bits.
    ``anchors`` is true for rows that are anchors. Positives are the best other rows of an anchor's label;
    negatives the best ``negatives`` rows of other labels that score from ``low`` to ``high`` percent
    of the positive. Equal scores go by key. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``. Rows with a null key or label, a null or
    empty vector, null or non-finite components, or another width than most take no part. Repeated
    rows count once; of different anchors with one key, the least one is asked for.
    """
    names = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    index = build(settled(scaled(vectors, anchors, scale, key, label, vector)))
    if index is None:
        return vectors.sparkSession.createDataFrame([], names)
    asked = settled(index.posts.where("asks").groupBy("key").agg(
        F.min(F.struct("label", "vector")).alias("a")).select("key", "a.*"))
    window = "array<struct<score:long,low:long,high:long>>"
    best = Window.partitionBy("anchor", "asked").orderBy(F.desc("score"), "key")

    def top(found: DataFrame, count: int) -> DataFrame:
        return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)

    near = settled(top(index.search(asked.withColumn("given", F.lit(None).cast(window)), _positives,
                                    positives), positives))
    # Whole scores in the window: low * positive <= 100 * negative <= high * positive.
    limits = near.groupBy(F.col("anchor").alias("key")).agg(F.collect_set(F.struct(
        "score", hundredth(low * F.col("score") + 99).alias("low"),
        hundredth(high * F.col("score")).alias("high"))).alias("given"))
    far = top(index.search(asked.join(limits, "key"), _negatives, negatives), negatives)
    return near.select(F.col("anchor").alias("anchor_id"), F.col("key").alias("positive_id"),
                       F.col("score").alias("positive_score")).join(
        far.select(F.col("anchor").alias("anchor_id"), F.col("asked").alias("positive_score"), "rank",
                   F.col("key").alias("negative_id"), F.col("score").alias("negative_score")),
        ["anchor_id", "positive_score"]).select(*(n.split(" ")[0] for n in names.split(", ")))
