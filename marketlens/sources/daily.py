"""Maintained table of daily bars: a merge writes only the dates it touches.

Bars are stored by month, sorted by symbol, so that filters on dates and symbols skip files and row
groups. Every merge writes its dates to a folder of its own and then a manifest that tells which
folder holds each date. One last small file makes the manifest current: a merge that stops earlier
leaves the table as it was, and nothing is ever overwritten. One job may merge at a time; folders
of replaced dates stay until the table's owner clears them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timefn import as_date
from ..session import exists, settled

MANIFEST = T.StructType([T.StructField("date", T.DateType()), T.StructField("run", T.StringType())])
COMMITS = T.StructType([T.StructField("version", T.LongType()), T.StructField("run", T.StringType())])


def month_of(date) -> F.Column:
    return F.date_format(date, "yyyy-MM")


class DailyTable:
    """Rows of ``schema`` (with a ``symbol`` and a ``date``) below the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def _commit(self):
        """The newest complete merge, or None before the first."""
        path = os.path.join(self.path, "commits")
        if not exists(self.spark, path):
            return None
        return self.spark.read.schema(COMMITS).parquet(path).orderBy(F.desc("version")).first()

    def exists(self) -> bool:
        return exists(self.spark, os.path.join(self.path, "commits"))

    def manifest(self) -> DataFrame:
        """The folder that holds each date: one row per date of the table."""
        commit = self._commit()
        if commit is None:
            return self.spark.createDataFrame([], MANIFEST)
        return self.spark.read.schema(MANIFEST).parquet(
            os.path.join(self.path, "manifests", commit["run"]))

    def read(self, since=None, until=None) -> DataFrame:
        """The rows dated from ``since`` to ``until``, both included; months outside are not read."""
        days = self.manifest()
        if since is not None:
            days = days.where(F.col("date") >= F.lit(as_date(since)))
        if until is not None:
            days = days.where(F.col("date") <= F.lit(as_date(until)))
        runs = [r["run"] for r in days.select("run").distinct().collect()]  # one a date at most
        if not runs:
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType([*self.schema.fields, *(T.StructField(c, T.StringType())
                                                      for c in ("run", "month"))])
        rows = self.spark.read.schema(stored).parquet(os.path.join(self.path, "data"))
        rows = rows.where(F.col("run").isin(runs))
        for bound, within in ((since, "__ge__"), (until, "__le__")):
            if bound is not None:
                day = F.lit(as_date(bound))
                rows = rows.where(getattr(F.col("month"), within)(month_of(day))
                                  & getattr(F.col("date"), within)(day))
        # Dates written anew by a later merge are still in the folders of earlier ones.
        return rows.join(F.broadcast(days), ["date", "run"], "left_semi").select(*self.schema.names)

    def merge(self, fresh: DataFrame, pick: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Merge ``fresh`` rows in: ``pick`` keeps one row per key of old and fresh ones together.

        Only the dates of ``fresh`` are read and written. Returns the whole table.
        """
        fresh = settled(fresh.select(*self.schema.names))
        touched = settled(fresh.select("date").distinct())
        span = touched.agg(F.min("date").alias("since"), F.max("date").alias("until")).first()
        if span["since"] is None and self.exists():
            return self.read()
        before, commit, run = self.manifest(), self._commit(), uuid.uuid4().hex
        old = self.read(span["since"], span["until"]).join(F.broadcast(touched), "date", "left_semi")
        (pick(old.unionByName(fresh)).select(*self.schema.names)
         .withColumn("month", month_of("date")).repartition("month")
         .sortWithinPartitions("month", "symbol", "date")
         .write.partitionBy("month").parquet(os.path.join(self.path, "data", f"run={run}")))
        (before.join(touched, "date", "left_anti").unionByName(touched.withColumn("run", F.lit(run)))
         .coalesce(1).write.parquet(os.path.join(self.path, "manifests", run)))
        version = 1 if commit is None else commit["version"] + 1
        (self.spark.createDataFrame([(version, run)], COMMITS).coalesce(1)
         .write.mode("append").parquet(os.path.join(self.path, "commits")))
        return self.read()
