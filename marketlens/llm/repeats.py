"""Units of text (lines, sentences) with digests, for finding what documents share."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import slices

LINES = r"\n"
SENTENCES = r"\n|(?<=[.])\s"


def pieces(text: str, cut: re.Pattern) -> Iterator[tuple[int, int, list[str]]]:
    """Start, end and lower-case words of each unit that has words."""
    start = 0
    while start < len(text):
        mark = cut.search(text, start)
        end, following = mark.span() if mark else (len(text), len(text))
        found = text[start:end].lower().split()
        if found:
            yield start, end, found
        start = following


def units(docs: DataFrame, ends: str, least_words: int, key: str = "doc_id",
          text: str = "text") -> DataFrame:
    """One row per unit that has words.

    Columns: ``key``, ``print`` (hash of the whole text), ``nth`` (number of the unit among
    those of its text), ``start`` and ``end`` (code points, end exclusive), ``digest`` of the
    unit in lower case with single spaces, ``copy`` (equal units before it in the text) and
    ``words``. The digest of a unit under ``least_words`` words covers the unit before it too, so
    short ones are equal only where they follow the same text. Null texts have no units.
    """
    cut = re.compile(ends)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows, nths, starts, finishes, digests, copies, sizes = [], [], [], [], [], [], []
            for row, value in enumerate(batch.column("text").to_pylist()):
                seen: Counter = Counter()
                before = b""
                for nth, (start, end, found) in enumerate(pieces(value or "", cut)):
                    unit = " ".join(found).encode("utf-8", "replace")
                    if len(found) < least_words:
                        unit = before + b"\n" + unit
                    before = xxhash.xxh3_64_digest(unit)
                    digest = int.from_bytes(before) - (1 << 63)
                    rows.append(row)
                    nths.append(nth)
                    starts.append(start)
                    finishes.append(end)
                    digests.append(digest)
                    copies.append(seen[digest])
                    sizes.append(len(found))
                    seen[digest] += 1
            at = pa.array(rows, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(at), batch.column("print").take(at),
                 *(pa.array(v, pa.int64())
                   for v in (nths, starts, finishes, digests, copies, sizes))],
                names=["key", "print", "nth", "start", "end", "digest", "copy", "words"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key].alias("key"), F.xxhash64(docs[text]).alias("print"),
                       docs[text].alias("text")).where("text is not null").mapInArrow(
        split, f"key {kind}, print long, nth long, start long, end long, digest long, "
               "copy long, words long")


def remove_spans(docs: DataFrame, spans: DataFrame, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``docs`` with the ``removed`` spans of ``spans`` cut out of their texts.

    ``spans`` has ``key``, ``print`` and ``removed``: disjoint structs in order with ``start``
    and ``end``. The column ``removed`` is added, empty where nothing goes; original offsets
    stay readable there.
    """
    spans = spans.withColumnsRenamed({"key": "_key", "print": "_print"})
    joined = docs.join(spans, (docs[key] == F.col("_key"))
                       & (F.xxhash64(docs[text]) == F.col("_print")), "left")
    body = joined[text]
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform("removed", lambda s: s["end"]))
    ends = F.concat(F.transform("removed", lambda s: s["start"]),
                    F.array(F.length(body).cast("long")))
    kept = F.array_join(F.zip_with(
        starts, ends, lambda s, e: F.substring(body, (s + 1).cast("int"), (e - s).cast("int"))), "")
    empty = F.array().cast(spans.schema["removed"].dataType)
    return joined.select(
        *(F.when(F.col("removed").isNull(), body).otherwise(kept).alias(text) if c == text
          else docs[f"`{c}`"] for c in docs.columns),
        F.coalesce("removed", empty).alias("removed"))
