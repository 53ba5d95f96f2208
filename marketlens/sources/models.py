"""Stored forecast models: trees by training run, and a small index of all versions.

A training run writes its models to a folder of its own, then adds its versions to the index in
one file. That file makes the run count, for scoring and as the log of trained models alike: a run
that stops earlier leaves no version behind. Finding the newest version reads the index alone;
scoring then reads the trees of the chosen runs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.forecast import FAILED, STORE_SCHEMA, newest_models
from ..session import exists

INDEX = T.StructType([STORE_SCHEMA[c] for c in (
    "symbol", "horizon", "kind", "version", "trained_at", "accuracy")] + [T.StructField("run", T.StringType())])
KEYS = ["symbol", "horizon", "kind"]


class ModelStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def index(self) -> DataFrame | None:
        """One row per stored model version, or None before the first training run."""
        path = os.path.join(self.path, "index")
        return self.spark.read.schema(INDEX).parquet(path) if exists(self.spark, path) else None

    def append(self, models: DataFrame) -> DataFrame:
        """Fit and store versioned models as one run. Returns its rows, with those that failed."""
        run = uuid.uuid4().hex
        path = os.path.join(self.path, "models", f"run={run}")
        models.write.parquet(path)
        stored = self.spark.read.schema(STORE_SCHEMA).parquet(path)
        # One small row per model: a single file, so that all versions appear at once.
        (stored.where(F.col("kind") != FAILED).withColumn("run", F.lit(run)).select(*INDEX.names)
         .coalesce(1).write.mode("append").parquet(os.path.join(self.path, "index")))
        return stored

    def newest(self) -> DataFrame | None:
        """The newest version of each model with its trees; other runs are not read."""
        index = self.index()
        if index is None:
            return None
        chosen = newest_models(index).select(*KEYS, "version", "run")
        runs = [r["run"] for r in chosen.select("run").distinct().collect()]  # training runs in use
        stored = T.StructType([*STORE_SCHEMA.fields, INDEX["run"]])
        models = self.spark.read.schema(stored).parquet(os.path.join(self.path, "models"))
        return (models.where(F.col("run").isin(runs))
                .join(chosen, [*KEYS, "version", "run"], "left_semi").select(*STORE_SCHEMA.names))
