"""Packing tokenized documents into fixed windows with little padding.

Best-fit decreasing: the longest pieces go first, each into the open window with the least room
that still holds it. Every task packs the pieces that it has just made, and stores them once with
their windows. Only the few windows that stay badly filled are taken apart and packed again, those
of many tasks together. Pieces of one length are interchangeable, so the plan is worked out on
counts per length, whole ranges at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.llm.bytepairs import TextEncoder
from marketlens.llm.common import settled, slices, with_columns, without

HELD_BYTES = 24 << 20  # pieces that a task packs together
WELL_FILLED = 0.99  # share of a window from which on it is left as it is
TASKS_TOGETHER = 32  # whose badly filled windows are packed again by one task


class Tokenizer:
    """Cuts texts into pieces of token ids: full windows and one remainder."""

    def __init__(self, definition, window: int, end_id: int, key: str):
        self.definition, self.window, self.key = definition, window, key
        self.close = np.array([end_id], dtype="<u4").tobytes()

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, window = TextEncoder(self.definition.value), self.window
        for batch in slices(batches, "text"):
            rows, starts, lengths, totals, ids = [], [], [], [], []
            for row, found in enumerate(encoder.encode(batch.column("text").to_pylist())):
                whole = found + self.close
                total = len(whole) // 4
                for start in range(0, total, window):
                    piece = whole[4 * start:4 * (start + window)]
                    rows.append(row)
                    starts.append(start)
                    lengths.append(len(piece) // 4)
                    totals.append(total)
                    ids.append(piece)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(rows, pa.int32())), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()),
                 pa.array(ids, pa.binary())],
                names=[self.key, "start", "length", "doc_tokens", "ids"])


class Segment(NamedTuple):
    """Pieces ``first`` to ``last`` (exclusive) of one length, ``each`` of them to a window."""

    length: int
    first: int
    last: int
    each: int
    window_id: int
    offset: int


class OpenWindows:
    """Ranges of open windows by remaining capacity, in a segment tree of their presence."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.present = [False] * (2 * self.leaves)
        self.ranges: dict[int, list[tuple[int, int]]] = {}

    def _mark(self, capacity: int, present: bool) -> None:
        node = capacity + self.leaves
        self.present[node] = present
        while node > 1:
            node //= 2
            self.present[node] = self.present[2 * node] or self.present[2 * node + 1]

    def add(self, capacity: int, first: int, count: int) -> None:
        if capacity and count:
            self.ranges.setdefault(capacity, []).append((first, count))
            self._mark(capacity, True)

    def take(self, capacity: int) -> tuple[int, int]:
        """Remove and return one range of windows with this capacity."""
        taken = self.ranges[capacity].pop()
        if not self.ranges[capacity]:
            self._mark(capacity, False)
        return taken

    def tightest(self, length: int) -> int | None:
        """The least capacity of an open window that holds ``length`` more ids."""
        node = length + self.leaves
        while not self.present[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node //= 2
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.present[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit(counts: dict[int, int], window: int) -> list[Segment]:
    """Best-fit decreasing over ``counts`` pieces of each length, whole ranges at a time.

    Equal pieces fill a window until no further one fits, since that window stays the
    tightest; so a range of equal windows takes a range of equal pieces in one step.
    """
    opened, windows, plan = OpenWindows(window), 0, []
    for length in sorted(counts, reverse=True):
        done, total = 0, counts[length]
        while done < total:
            capacity = opened.tightest(length)
            if capacity is None:
                fresh = math.ceil((total - done) / (window // length))
                opened.add(window, windows, fresh)
                windows += fresh
                continue
            first, count = opened.take(capacity)
            each = capacity // length
            full = min(count, (total - done) // each)
            if full:
                plan.append(Segment(length, done, done + full * each, each, first,
                                    window - capacity))
                opened.add(capacity - each * length, first, full)
                done += full * each
            if full < count:
                rest = min(each, total - done)
                if rest:
                    plan.append(Segment(length, done, done + rest, each, first + full,
                                        window - capacity))
                    opened.add(capacity - rest * length, first + full, 1)
                    done += rest
                opened.add(capacity, first + full + bool(rest), count - full - bool(rest))
    return plan


def placed(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The window of each piece, numbered from 0, and its offset there."""
    order = np.argsort(lengths, kind="stable")
    kinds, firsts, counts = np.unique(lengths[order], return_index=True, return_counts=True)
    begins = dict(zip(kinds.tolist(), firsts.tolist(), strict=True))
    windows, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for part in best_fit(dict(zip(kinds.tolist(), counts.tolist(), strict=True)), window):
        rows = order[begins[part.length] + part.first:begins[part.length] + part.last]
        place, nth = np.divmod(np.arange(len(rows)), part.each)
        windows[rows], offsets[rows] = part.window_id + place, part.offset + nth * part.length
    return windows, offsets


class Packer:
    """Packs what one task has, a bounded amount at a time.

    Adds ``_window`` (numbered within the task), ``offset`` and ``_loose``: whether the window is
    badly filled.
    """

    def __init__(self, window: int):
        self.window = window

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, first = [], 0, 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= HELD_BYTES:
                first = yield from self._pack(held, first)
                held, size = [], 0
        yield from self._pack(held, first)
        held.clear()
        pa.default_memory_pool().release_unused()  # the worker goes on to other tasks

    def _pack(self, held: list[pa.RecordBatch], first: int):
        if not sum(batch.num_rows for batch in held):
            return first
        lengths = np.concatenate([batch.column("length").to_numpy() for batch in held])
        windows, offsets = placed(lengths, self.window)
        loose = np.bincount(windows, weights=lengths)[windows] < WELL_FILLED * self.window
        start = 0
        for batch in held:
            part = slice(start, start + batch.num_rows)
            yield with_columns(batch, _window=pa.array(first + windows[part]), offset=pa.array(offsets[part]),
                               _loose=pa.array(loose[part]))
            start = part.stop
        return first + int(windows.max()) + 1


def _finished(packed: DataFrame, window: int) -> DataFrame:
    """Packs the loose windows of neighbouring tasks again and numbers all windows."""
    packed = settled(packed.withColumn("_task", F.spark_partition_id().cast("long")))
    kept = [c for c in packed.columns if c not in ("_window", "_loose", "_task", "offset")]
    names = [*(f"`{c}`" for c in kept), "sequence_id", "offset"]

    def again(key: tuple, table: pa.Table) -> pa.Table:
        windows, offsets = placed(table.column("length").to_numpy(), window)
        number = (1 << 62) + (key[0].as_py() << 32) + windows  # above all others
        return table.select(kept).append_column("sequence_id", pa.array(number)).append_column(
            "offset", pa.array(offsets))

    tight = packed.where("not _loose").withColumn("sequence_id", F.shiftleft("_task", 32) + F.col("_window"))
    tight = tight.select(*names)
    loose = packed.where("_loose").groupBy(F.floor(F.col("_task") / TASKS_TOGETHER).alias("_group"))
    return tight.unionByName(loose.applyInArrow(again, tight.schema))


def _added(schema: StructType) -> StructType:
    return StructType(list(schema.fields)).add("_window", "long").add("offset", "long").add("_loose", "boolean")


def pack(pieces: DataFrame, window: int = 4096) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there, gapless from 0.

    ``pieces`` has a ``length`` from 1 to ``window`` per row; all its other columns are kept,
    but for columns named like the two added ones, which are replaced. Sequence ids are unique, but
    not consecutive. An empty table gives an empty table; repeated rows are pieces of their own.
    """
    pieces = without(pieces, "sequence_id", "offset", "_window", "_loose", "_task").withColumn(
        "length", F.col("length").cast("long"))
    return _finished(pieces.mapInArrow(Packer(window), _added(pieces.schema)), window)


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 4096, end_id: int = 2,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every document, cut into full windows and one remainder, and packed.

    Returns one row per piece: the key, ``start`` (ids of the document before the piece),
    ``length``, ``doc_tokens`` (with the end id that closes each document), ``ids``
    (little-endian unsigned 32-bit numbers), ``sequence_id`` and ``offset`` as :func:`pack` gives
    them. A null or empty text gives the end id alone; repeated rows give repeated pieces; other
    columns are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    cut, packer = Tokenizer(definition, window, end_id, key), Packer(window)
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    pieces = StructType([docs.schema[key]]).add("start", "long").add("length", "long").add(
        "doc_tokens", "long").add("ids", "binary")
    return _finished(rows.mapInArrow(lambda batches: packer(cut(batches)), _added(pieces)), window)
