"""From landed documents to packed training sequences, in five stored stages.

``STAGES`` names each stage with its function ``(spark, docs, root) -> DataFrame``; every stage
works on all that the one before kept, written to Parquet in the session's shared checkpoint
folder and read again. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import alignment, decontamination, jobs, similar, toxicity
from marketlens.llm.common import read
from marketlens.session import run_path


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keeps_other_columns(stage: Stage) -> Stage:
    """``stage`` with all further columns of its documents set aside, so that no name clashes."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        if not others:
            return stage(spark, docs, root)
        aside = docs.select(*(c for c in docs.columns if c in COLUMNS),
                            F.struct(*(F.col(f"`{c}`") for c in others)).alias("other_columns"))
        return stage(spark, aside, root).select(
            *(F.col(c) if c in COLUMNS else F.col("other_columns")[c].alias(c) for c in docs.columns))

    return run_stage


@keeps_other_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model, learned from labelled ones, does not reject."""
    model = jobs.toxicity_model(docs, read(spark, root, "labels"))
    scored = toxicity.score(docs, model)
    return scored.where(F.col("score") < jobs.TOXIC_FROM).drop("score")


@keeps_other_columns
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the blocks of lines that an earlier one has; emptied ones go."""
    kept = alignment.delete_shared_blocks(docs).where(
        (F.size("removed") == 0) | (F.trim(F.translate("text", "\r\n\t", "   ")) != ""))
    return kept.drop("removed").withColumn("n_chars", F.when(
        F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text"))
        .cast(docs.schema["n_chars"].dataType)).select(docs.columns)


@keeps_other_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, the earliest, of each class of similar ones."""
    return similar.one_of_each(docs)


@keeps_other_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that repeat no benchmark passage."""
    found = decontamination.find_passages(docs, read(spark, root, "benchmark"))
    return found.where(F.size("hits") == 0).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document, each piece with its place in the training sequences."""
    return jobs.packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``; returns what the last one makes."""
    docs = read(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = run_path(spark, "corpus", str(number))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
