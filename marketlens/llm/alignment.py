"""Line deduplication by aligning documents that share runs of lines.

A run is the fewest neighbouring lines, from a line on or up to it, that have enough words. Each
run leads its document to the first one that holds it, so every line of a shared block leads to
a document that holds enough of the block. The two are aligned by patience diff, and by equal
shifts where their blocks differ in order or number. Common blocks are deleted from the later
document.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import slices, without
from marketlens.llm.repeats import LINES, pieces, remove_spans

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("of", pa.int64())]))


def longest_rising(pairs: list[tuple[int, int]]) -> list[int]:
    """Which of ``pairs``, rising in their first number, form a longest run rising in the second."""
    tops: list[int] = []
    heads: list[int] = []
    before: list[int] = []
    for i, (_, other) in enumerate(pairs):
        pile = bisect_left(tops, other)
        before.append(heads[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(other)
            heads.append(i)
        else:
            tops[pile], heads[pile] = other, i
    chain, i = [], heads[-1] if heads else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def long_blocks(lines: list[dict], least_words: int) -> Iterator[dict]:
    """The lines of all blocks that are adjacent in both documents and have enough words."""
    block: list[dict] = []
    for line in [*lines, None]:
        if block and (line is None or line["nth"] != block[-1]["nth"] + 1
                      or line["there"] != block[-1]["there"] + 1):
            if sum(entry["words"] for entry in block) >= least_words:
                yield from block
            block = []
        if line is not None:
            block.append(line)


def common_blocks(lines: list[dict], least_words: int) -> list[dict]:
    """Spans of one document's lines that align with other documents, adjacent lines joined.

    ``lines`` holds, per line and other document, the line's place in both. A line may have
    several places in the other document, and several lines may have the same one.
    """
    by_other = defaultdict(list)
    for line in lines:
        by_other[line["of"]].append(line)
    best: dict[int, dict] = {}
    for of in sorted(by_other):
        # A line's last place comes first, so that a rising run takes only one of them.
        mine = sorted(by_other[of], key=lambda line: (line["nth"], -line["there"]))
        chain = longest_rising([(line["nth"], line["there"]) for line in mine])
        for line in long_blocks([mine[i] for i in chain], least_words):
            best.setdefault(line["nth"], line)
        if len(chain) < len(mine):  # some blocks are in another order, or there more than once
            mine.sort(key=lambda line: (line["there"] - line["nth"], line["nth"]))
            for line in long_blocks(mine, least_words):
                best.setdefault(line["nth"], line)
    spans: list[dict] = []
    last = -2
    for nth in sorted(best):
        line = best[nth]
        if nth == last + 1 and spans[-1]["of"] == line["of"]:
            spans[-1]["end"] = line["end"]
        else:
            spans.append({"start": line["start"], "end": line["end"], "of": line["of"]})
        last = nth
    return spans


def shortest_runs(words: list[int], least_words: int) -> list[tuple[int, int]]:
    """First and last line (exclusive) of the shortest runs from each line on and up to each line.

    Together they cover every line of every block that has ``least_words`` words.
    """
    total = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    ends = np.searchsorted(total, total[:-1] + least_words)
    starts = np.searchsorted(total, total[1:] - least_words, side="right") - 1
    return sorted({(i, end) for i, end in enumerate(ends.tolist()) if end < len(total)}
                  | {(start, i + 1) for i, start in enumerate(starts.tolist()) if start >= 0})


def _runs(docs: DataFrame, least_words: int, key: str, text: str) -> DataFrame:
    """One row per run: ``key``, ``print``, ``nth`` of its first line, ``digest`` and ``lines``.

    ``lines`` has start, end and number of words of each line, one line after another.
    """
    cut = re.compile(LINES)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows, nths, digests, spans = [], [], [], []
            for row, value in enumerate(batch.column("text").to_pylist()):
                lines, prints = [], []
                for start, end, words in pieces(value, cut):
                    lines.append((start, end, len(words)))
                    prints.append(xxhash.xxh3_64_digest(" ".join(words)))
                for first, last in shortest_runs([line[2] for line in lines], least_words):
                    rows.append(row)
                    nths.append(first)
                    digests.append(xxhash.xxh3_64_intdigest(b"".join(prints[first:last]))
                                   - (1 << 63))
                    spans.append([number for line in lines[first:last] for number in line])
            at = pa.array(rows, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(at), batch.column("print").take(at),
                 pa.array(nths, pa.int64()), pa.array(digests, pa.int64()),
                 pa.array(spans, pa.list_(pa.int64()))],
                names=["key", "print", "nth", "digest", "lines"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(docs[key].alias("key"), F.xxhash64(docs[text]).alias("print"),
                        docs[text].alias("text")).where("key is not null and text is not null")
            .mapInArrow(find, f"key {kind}, print long, nth long, digest long, lines array<long>"))


def shared_blocks(docs: DataFrame, least_words: int = 8, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Blocks of lines to delete: ``key``, ``print`` and ``removed`` spans in code points.

    A block has at least ``least_words`` words; ``of`` is the earlier document (by key) that
    has it. Every such block goes that any earlier document has, in whatever order. Keys are
    integers; rows that share a key count as one document and rows with a null key keep
    everything. Each run is compared with its first holder only, so the work grows with the
    number of lines.
    """
    found = _runs(docs, least_words, key, text)
    holders = (found.groupBy("digest")
               .agg(F.min(F.struct("key", "print", "nth")).alias("first"),
                    F.max("key").alias("last")).where("first.key < last")
               .select("digest", F.col("first.key").alias("of"), F.col("first.nth").alias("there")))
    runs = (found.join(holders, "digest").where("of < key").groupBy("key", "print")
            .agg(F.collect_set(F.struct("nth", "of", "there", "lines")).alias("runs")))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed = []
            for runs in batch.column("runs").to_pylist():
                lines = {}
                for run in runs:
                    each = zip(*[iter(run["lines"])] * 3, strict=True)
                    for i, (start, end, words) in enumerate(each):
                        nth, there = run["nth"] + i, run["there"] + i
                        lines[nth, there, run["of"]] = {
                            "nth": nth, "there": there, "of": run["of"], "start": start,
                            "end": end, "words": words}
                removed.append(common_blocks(list(lines.values()), least_words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("print"), pa.array(removed, _SPANS)],
                names=["key", "print", "removed"])

    kind = docs.schema[key].dataType.simpleString()
    return runs.mapInArrow(align, f"key {kind}, print long, "
                                  "removed array<struct<start:long,end:long,of:long>>"
                           ).where(F.size("removed") > 0)


def delete_shared_blocks(docs: DataFrame, least_words: int = 8, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """``docs`` without the blocks that earlier documents have; ``removed`` tells what went.

    The line ends around a deleted block stay. Null and empty texts are unchanged; an input
    column ``removed`` is replaced.
    """
    docs = without(docs, "removed")
    return remove_spans(docs, shared_blocks(docs, least_words, key, text), key, text)
