"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC session clock (dates and clock labels are
# computed from instants), adaptive execution for runtime re-planning and
# skew splitting, Arrow for the pandas kernels.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "marketlens",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session clock to UTC; all date and clock logic relies on it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Read from the SparkContext (``setCheckpointDir``) or the
    ``spark.checkpoint.dir`` setting. Jobs that persist state (streams, model
    tables, merged clean tables) write below it, so a lost executor never
    takes job state with it.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and sc.master.startswith("local"):
        # Local mode runs on one machine, so its own temp folder is the shared one.
        path = tempfile.mkdtemp(prefix="marketlens-checkpoints-")
    if not path:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir (or call "
            "sparkContext.setCheckpointDir) to a shared, durable folder")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "marketlens", *parts)


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder for several readers."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in whatever file system it names (the default one without a name).

    Like Spark's readers, it takes a pattern such as ``folder/*.parquet`` too.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(files.globStatus(hadoop))


def run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of a job."""
    return work_path(spark, *parts, uuid.uuid4().hex)
