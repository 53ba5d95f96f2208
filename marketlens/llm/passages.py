"""Removing passages that an earlier document, or the same one, already has.

Sentences and lines are normalised and hashed; of each digest the earliest occurrence by
document key stays. A run of repeated sentences goes when it has enough words, so short common
phrases stay in place. A few words between repeated sentences go only if they are repeated there.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import without
from marketlens.llm.repeats import SENTENCES, remove_spans, units

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("of", pa.int64())]))


def repeated_passages(docs: DataFrame, least_words: int = 20, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Passages to remove: ``key``, ``print``, and ``removed`` spans in original code points.

    ``of`` is the first document that has the passage's first sentence. Keys are integers;
    rows that share a key count as one document, so neither loses text to the other; rows with
    a null key keep all but their own repeats.
    """
    found = units(docs, SENTENCES, 4, key, text)
    first = (found.groupBy("digest")
             .agg(F.min("key").alias("of"), F.max("key").alias("last"),
                  F.max("copy").alias("most"))
             .where((F.col("of") < F.col("last")) | (F.col("most") > 0)))
    later = (found.join(first.select("digest", "of"), "digest")
             .where((F.col("key") > F.col("of")) | (F.col("copy") > 0))
             .groupBy("key", "print")
             .agg(F.array_sort(F.collect_set(
                 F.struct("nth", "start", "end", "words", "of"))).alias("units")))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed = []
            for found in batch.column("units").to_pylist():
                spans, last, size = [], -2, 0
                for unit in found:
                    if unit["nth"] != last + 1:
                        if spans and size < least_words:
                            spans.pop()
                        spans.append({"start": unit["start"], "end": 0, "of": unit["of"]})
                        size = 0
                    spans[-1]["end"], last, size = unit["end"], unit["nth"], size + unit["words"]
                if spans and size < least_words:
                    spans.pop()
                removed.append(spans)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("print"), pa.array(removed, _SPANS)],
                names=["key", "print", "removed"])

    kind = docs.schema[key].dataType.simpleString()
    return later.mapInArrow(runs, f"key {kind}, print long, "
                                  "removed array<struct<start:long,end:long,of:long>>"
                            ).where(F.size("removed") > 0)


def remove_repeated_passages(docs: DataFrame, least_words: int = 20, key: str = "doc_id",
                             text: str = "text") -> DataFrame:
    """``docs`` without repeated passages, and the spans that went in ``removed``.

    Null and empty texts stay as they are; an input column ``removed`` is replaced.
    """
    docs = without(docs, "removed")
    return remove_spans(docs, repeated_passages(docs, least_words, key, text), key, text)
