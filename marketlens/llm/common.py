"""Helpers shared by the corpus operators: work tables, words, column names, Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import checkpoint_root

# Word bytes of UTF-8 text: digits, letters (A-Z lowered) and everything beyond ASCII.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256))


def words(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters and digits and of any non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A corpus table below ``root``, stored as one file or as a folder of part files."""
    return spark.read.parquet(f"{root}/{table}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    Later steps read the stored rows, so they agree on them and survive lost executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def small_side(stored: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """A stored table of a few numbers a row, for a join: broadcast if its rows are counted as few.

    The other side, with whole texts, then stays where it is. Larger tables are joined by shuffles.
    """
    return F.broadcast(stored) if stored.count() <= most_rows else stored


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` less the columns whose names (in any case) an operator is about to add."""
    taken = {name.lower() for name in names}
    return df.select(*(df[f"`{c}`"] for c in df.columns if c.lower() not in taken))


def slices(batches: Iterator[pa.RecordBatch], column: str,
           most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts (or lists of ids) of one slice stay near ``most_bytes``."""
    for batch in batches:
        start, size = 0, 0
        values = batch.column(column)
        lengths = (pa.compute.multiply(pa.compute.list_value_length(values), 4)
                   if pa.types.is_list(values.type) else pa.compute.binary_length(values)).to_pylist()
        for row, length in enumerate(lengths):
            if size and size + (length or 0) > most_bytes:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += (length or 0) + 64
        if start < batch.num_rows:
            yield batch.slice(start)


def with_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """``batch`` with further columns behind its own."""
    return pa.RecordBatch.from_arrays([*batch.columns, *columns.values()],
                                      names=[*batch.schema.names, *columns])
