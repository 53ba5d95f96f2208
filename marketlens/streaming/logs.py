"""Batch-keyed tables written by streams.

Two shapes:
  * versioned rows (``upsert``/``read_current``): each batch writes the rows it
    changed under ``batch=<id>``; the current row of a key is the one from the
    greatest batch id.
  * published snapshots (``publish``/``read_published``): each batch writes the
    whole new content plus a marker; the current content is the latest marker's.
Rewriting one batch id overwrites only its own folder, so retries are idempotent.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import exists


def _batch_dir(table: str, batch_id: int) -> str:
    return os.path.join(table, f"batch={batch_id:012d}")


def append_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_dir(table, batch_id))


def upsert(df: DataFrame, table: str, batch_id: int) -> None:
    append_batch(df, table, batch_id)


def landed(spark: SparkSession, root: str, name: str, schema: T.StructType,
           max_files: int | None = None) -> DataFrame:
    """A landed table as a stream, whether it is stored as one file or as a folder of parts."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(os.path.join(root, f"{name}.parquet*"))


def _read(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    if not exists(spark, table):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(table)


def read_log(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Every row of every batch (with its ``batch`` id)."""
    return _read(spark, table, schema)


def read_current(spark: SparkSession, table: str, schema: T.StructType, keys) -> DataFrame:
    """Current version of each key: the row from the greatest batch id."""
    df = _read(spark, table, schema)
    others = [f.name for f in schema.fields if f.name not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in others])


def publish(df: DataFrame, table: str, batch_id: int) -> None:
    """Replace the published content with ``df`` as of this batch."""
    append_batch(df, os.path.join(table, "content"), batch_id)
    marker = df.sparkSession.createDataFrame([(batch_id,)], "published long")
    append_batch(marker, os.path.join(table, "versions"), batch_id)


def published_batch(spark: SparkSession, table: str):
    versions = _read(spark, os.path.join(table, "versions"),
                     T.StructType([T.StructField("published", T.LongType())]))
    row = versions.agg(F.max("batch").alias("b")).first()
    return None if row is None else row["b"]


def before(spark: SparkSession, table: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """What the batch before this one published; empty for the first.

    A stream numbers its batches without gaps and ends each before the next, so this reads one
    folder however many batches there were.
    """
    path = _batch_dir(os.path.join(table, "content"), batch_id - 1)
    if batch_id == 0 or not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_published(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The content published by the latest batch (empty before the first one)."""
    b = published_batch(spark, table)
    if b is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_batch_dir(os.path.join(table, "content"), b))
