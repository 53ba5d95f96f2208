"""Finding benchmark passages in documents by multi-pattern search.

The test strings are all windows of ten consecutive words of each benchmark item. The search
follows Wu and Manber, with words for letters: a shift table on blocks of words tells how far
the search may skip, a hash of the words up to the window's end picks the test string, and a
direct comparison confirms it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import slices, with_columns, without, words

BLOCK_BYTES = 32 << 20  # benchmark text that one pass over the documents searches for
TABLE_BITS = 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Windows:
    """Test strings of one length in words: shift table, suffix hashes, words, items."""

    def __init__(self, windows: np.ndarray, items: list[tuple]):
        self.length = windows.shape[1]
        self.block = min(3, self.length)
        self.skip = self.length - self.block + 1
        self.shift = np.full(1 << TABLE_BITS, self.skip, dtype=np.int8)
        for end in range(self.block - 1, self.length):
            np.minimum.at(self.shift, self._slot(windows, np.arange(len(windows)), end),
                          np.int8(self.length - 1 - end))
        keys = self._key(windows.ravel(), np.arange(1, len(windows) + 1) * self.length - 1)
        order = np.argsort(keys, kind="stable")
        self.keys, self.windows, self.items = keys[order], windows[order], [items[i] for i in order]
        self.bucket = int(np.max(np.unique(keys, return_counts=True)[1]))

    def _slot(self, rows: np.ndarray, which: np.ndarray, end: int) -> np.ndarray:
        return self._hash(rows[which, end - i] for i in range(self.block))

    @staticmethod
    def _hash(symbols: Iterable[np.ndarray]) -> np.ndarray:
        value = np.uint64(1)
        for symbol in symbols:
            value = (value ^ symbol.astype(np.uint64)) * _MIX
            value = value ^ (value >> np.uint64(29))
        return (value >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def _key(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = np.full(len(ends), 7, dtype=np.uint64)
        for i in range(self.length):
            value = (value ^ text[ends - i].astype(np.uint64)) * _MIX
            value = value ^ (value >> np.uint64(31))
        return value

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last words of all occurrences in ``text``, and which test string each one is.

        One search starts at every ``skip``-th word and runs up to the next start; all of
        them advance together.
        """
        at = np.arange(self.length - 1, len(text), self.skip)
        until = np.minimum(at + self.skip, len(text))
        ends = []
        while len(at):
            step = self.shift[self._hash(text[at - i] for i in range(self.block))]
            ends.append(at[step == 0])
            at = at + np.maximum(step, 1)
            going = at < until
            at, until = at[going], until[going]
        at = np.concatenate(ends) if ends else np.empty(0, dtype=np.int64)
        first = np.searchsorted(self.keys, keys := self._key(text, at))
        found = []
        for nth in range(self.bucket):  # more than one only where hashes collide
            which = np.minimum(first + nth, len(self.keys) - 1)
            same = np.flatnonzero(self.keys[which] == keys)
            span = text[at[same, None] - np.arange(self.length - 1, -1, -1)]
            same = same[(span == self.windows[which[same]]).all(axis=1)]
            found.append((at[same], which[same]))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


class Patterns:
    """All test strings of some benchmark items, ready to search documents for."""

    def __init__(self, rows: Iterable[tuple], size: int):
        self.symbols: dict[bytes, int] = {}
        by_length: dict[int, dict[tuple, set]] = {}
        for item, text in rows:
            ids = [self.symbols.setdefault(w, len(self.symbols) + 1) for w in words(text)]
            length = min(size, len(ids))
            for start in range(len(ids) - length + 1 if ids else 0):
                found = by_length.setdefault(length, {})
                found.setdefault(tuple(ids[start:start + length]), set()).add(item)
        self.tables = [Windows(np.array(list(w), dtype=np.int32), [tuple(i) for i in w.values()])
                       for w in by_length.values()]

    def search(self, texts: list) -> tuple[list[int], dict[int, tuple[list, set]]]:
        """Words per text, and for texts with occurrences: spans of hit words, and items."""
        symbol, counts, text = self.symbols.get, [], [0]
        for value in texts:
            found = words(value)
            counts.append(len(found))
            text.extend([symbol(word, 0) for word in found])
            text.append(0)  # no test string holds 0, so none spans two texts
        text = np.array(text, dtype=np.int32)
        starts = np.cumsum([1] + [n + 1 for n in counts])
        hits: dict[int, tuple[list, set]] = {}
        for table in self.tables:
            ends, which = table.find(text)
            order = np.argsort(ends)
            rows = np.searchsorted(starts, ends, side="right") - 1
            for i in order:
                spans, items = hits.setdefault(int(rows[i]), ([], set()))
                end = int(ends[i] - starts[rows[i]]) + 1
                spans.append((end - table.length, end))
                items.update(table.items[which[i]])
        return counts, hits


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10, text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Mark the words of each document that repeat ``size`` words in a row of a benchmark item.

    An item of fewer words is searched for as a whole; an item without words never occurs.
    Adds ``n_words``, ``hits`` (spans of words hit: start, end exclusive, in order, disjoint)
    and ``items`` (distinct items found, as strings, sorted). Null texts have no words; hits
    of items with a null id count, without an entry in ``items``. Input columns with the added
    names are replaced. Benchmarks of any size are searched for in blocks of bounded size, one
    pass over the documents each, without a shuffle.
    """
    names = ("n_words", "hits", "items")
    docs = without(docs, *names)
    items = benchmark.select(benchmark[item].cast("string").alias("item"),
                             benchmark[item_text].alias("text"))
    size_all = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size_all // BLOCK_BYTES + 1
    found = docs.select("*", F.lit(0).cast("long").alias("n_words"),
                        F.expr("cast(array() as array<struct<start:long,end:long>>)").alias("hits"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        found = _search(found, [tuple(r) for r in rows], size, text)
    return found


def _search(docs: DataFrame, rows: list[tuple], size: int, text: str) -> DataFrame:
    patterns = docs.sparkSession.sparkContext.broadcast(Patterns(rows, size))
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            counts, found = patterns.value.search(batch.column(text).to_pylist())
            hits, items = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
            for row, (new, ids) in found.items():
                old = [(s["start"], s["end"]) for s in hits[row]]
                hits[row] = [{"start": s, "end": e} for s, e in merged(old + new)]
                items[row] = sorted({*items[row], *(i for i in ids if i is not None)})
            rest = batch.select([c for c in batch.schema.names
                                 if c not in ("n_words", "hits", "items")])
            yield with_columns(rest, n_words=pa.array(counts, pa.int64()),
                               hits=pa.array(hits, spans), items=pa.array(items, pa.list_(pa.string())))

    return docs.mapInArrow(search, docs.schema)
