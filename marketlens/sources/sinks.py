"""Writers for result documents and maintained tables.

Result documents are JSON lines, one document per key, with a nullable
``error`` field: a symbol that cannot be computed carries its error and the
rest of the job is unaffected.

Maintained tables (clean bars, current profiles, long statements) are merged
by recomputing the winner per key over the existing table plus the new
rows. Every merge writes a new version beside the older ones and then a small
marker that makes it current, so a run that stops early leaves the table as it
was. Older versions stay until the table's owner clears them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import exists
from ..streaming.logs import publish, published_batch, read_published


def write_documents(df: DataFrame, path: str) -> None:
    """One JSON document per row (nulls kept as explicit fields)."""
    (df.write.mode("overwrite").option("ignoreNullFields", "false").json(path))


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The maintained table at ``path``, or None before its first complete write.

    A plain Parquet folder counts as the table until a first version is written beside its
    files. Read errors fail the job.
    """
    if published_batch(spark, path) is not None:
        return read_published(spark, path, schema)
    plain = os.path.join(path, "*.parquet")
    return spark.read.schema(schema).parquet(plain) if exists(spark, plain) else None


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version of the maintained table ``path`` and make it current."""
    publish(df, path, (published_batch(df.sparkSession, path) or 0) + 1)
    return read_published(df.sparkSession, path, df.schema)


def append_quarantine(df: DataFrame, path: str, run_id: str) -> None:
    """Rows set aside by an ingest, kept per run so reruns replace their own rows."""
    df.withColumn("run_id", F.lit(run_id)).write.mode("overwrite").parquet(
        os.path.join(path, f"run_id={run_id}"))
