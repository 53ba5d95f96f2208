"""Declared schemas of the landed tables and a loader for a folder of them.

Every table is read with its declared schema, so a file with an extra or
reordered column never changes a job's plan, and Parquet column pruning and
filter pushdown apply from the first scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .session import prepare

_TS = T.TimestampType()
_S = T.StringType()
_D = T.DoubleType()
_L = T.LongType()
_I = T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "bars": _schema(("symbol", _S), ("ts", _TS), ("tz", _S), ("open", _D), ("high", _D),
                    ("low", _D), ("close", _D), ("volume", _L), ("fetched_at", _TS)),
    "intraday_bars": _schema(("symbol", _S), ("ts", _TS), ("tz", _S), ("freq", _S),
                             ("open", _D), ("high", _D), ("low", _D), ("close", _D),
                             ("volume", _L)),
    "ticks": _schema(("symbol", _S), ("ts", _TS), ("seq", _L), ("price", _D), ("size", _L),
                     ("recv_ts", _TS)),
    "profiles": _schema(("symbol", _S), ("kind", _S), ("fetched_at", _TS), ("status", _I),
                        ("body", _S)),
    "statements": _schema(("symbol", _S), ("statement", _S), ("line_item", _S),
                          ("fetched_at", _TS), ("period_ends", T.ArrayType(T.DateType())),
                          ("amounts", T.ArrayType(_D))),
    "news_payloads": _schema(("provider", _S), ("query", _S), ("fetched_at", _TS),
                             ("status", _I), ("body", _S)),
    "social_payloads": _schema(("source", _S), ("channel", _S), ("fetched_at", _TS),
                               ("status", _I), ("body", _S)),
    "mover_payloads": _schema(("fetched_at", _TS), ("status", _I), ("body", _S)),
    "flight_payloads": _schema(("fetched_at", _TS), ("status", _I), ("body", _S)),
    "radar_payloads": _schema(("fetched_at", _TS), ("status", _I), ("body", _S)),
    "model_runs": _schema(("symbol", _S), ("horizon", _S), ("version", _L), ("trained_at", _TS),
                          ("accuracy", _D)),
    "universes": _schema(("universe", _S), ("symbol", _S), ("pos", _I), ("display_name", _S)),
    "lexicon": _schema(("word", _S), ("polarity", _D), ("intensity", _D),
                       ("is_negation", T.BooleanType())),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` from folder ``root`` with its declared schema."""
    prepare(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the landed tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark)
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
